"""Text operators against plain versions of what they compute, on small made-up tables with odd rows."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from loanworks.llm import jaccard_join, quality, secret_scan, substring_dedup, tokens, url_filter
from loanworks.llm.decontamination import contaminated_documents, short_items
from loanworks.llm.hashing import text_array
from loanworks.llm.line_dedup import remove_boilerplate
from loanworks.llm.packing import first_fit_decreasing, pack
from loanworks.llm.personal_data import find_personal_data, personal_data
from loanworks.llm.token_counts import END, document_token_counts, flat_token_files

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, source string, component string, hash string, group string"


def made_up_texts(seed: int = 1, n: int = 60) -> list[tuple]:
    """Random texts with copies, near copies and a shared passage; then null, empty and odd texts."""
    r = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    passage = " ".join(r.choices(words, k=30))
    texts = [" ".join(r.choices(words, k=r.randint(30, 120))) for _ in range(n)]
    for i in range(0, n, 4):
        parts = texts[i].split(" ")
        parts[r.randrange(len(parts))] = "Changed"
        texts.append(" ".join(parts))
        texts.append(texts[i])
        texts.append(f"{texts[i + 1]}\n{passage}")
    texts += [None, "", " \t\n", "two words", "Two Words", "é" * 50_000, "a " * 3_000, "1 2 3 4 5"]
    return [(i * 3, t, f"s{i % 12}", "x", "y", None) for i, t in enumerate(texts)] + [(None, texts[0], None, None, None, None)]


def components(edges) -> dict:
    root: dict = {}

    def find(x):
        root.setdefault(x, x)
        while root[x] != x:
            x = root[x]
        return x

    for a, b in edges:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {x: find(x) for x in root}


@pytest.mark.parametrize(("common", "block"), [(32, 512), (3, 4)])
def test_near_duplicates_match_all_pairs(spark, monkeypatch, common, block):
    monkeypatch.setattr(jaccard_join, "COMMON", common)
    monkeypatch.setattr(jaccard_join, "BLOCK", block)
    rows = made_up_texts()
    sets = {}
    for doc, text, *_ in rows:
        words = WORD.findall((text or "").lower())
        sets[doc] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    links = [
        (a, b) for a, b in combinations([d for d in sets if d is not None], 2)
        if sets[a] & sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])
    ]
    group = components(links)
    found = jaccard_join.jaccard_components(spark, spark.createDataFrame(rows, DOCS)).collect()
    assert Counter(map(tuple, found)) == Counter((d, len(sets[d]), group.get(d, d)) for d, *_ in rows)


def test_common_shingles_are_found_even_if_they_were_not_counted(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "FREQUENCIES", 0)
    r = random.Random(6)
    passage = " ".join(r.choices("abcdefgh", k=60))
    own = [" ".join(str(r.random()) for _ in range(8 + 4 * (i % 30))) for i in range(300)]
    rows = [(i, f"{passage} {own[i - i % 2]}{' end' * (i % 2)}") for i in range(300)]
    sets = [{tuple(w[k : k + 5]) for k in range(len(w) - 4)} for _, t in rows for w in [t.split()]]
    links = [(a, b) for a, b in combinations(range(300), 2) if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    group = components(links)
    found = jaccard_join.jaccard_components(spark, spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(set(group.values())) > 1
    assert {(d, c) for d, _, c in found} == {(d, group.get(d, d)) for d, _ in rows}


@pytest.mark.parametrize("chars", [12_000_000, 2_000])
def test_repeated_passages_match_a_dictionary_of_windows(spark, monkeypatch, chars):
    monkeypatch.setattr(substring_dedup, "BUCKET_CHARS", chars)
    rows = made_up_texts(2)
    first: dict = {}
    for doc, text, *_ in rows:
        words = WORD.findall(text or "")
        for k in range(len(words) - 12) if doc is not None else ():
            first.setdefault(tuple(words[k : k + 13]), doc)
    want = Counter()
    for doc, text, *_ in rows:
        words = WORD.findall(text or "")
        gone = set()
        for k in range(len(words) - 12) if doc is not None else ():
            if first[tuple(words[k : k + 13])] < doc:
                gone |= set(range(k, k + 13))
        want[(doc, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone))] += 1
    found = substring_dedup.remove_repeated_passages(spark.createDataFrame(rows, DOCS)).collect()
    assert Counter(map(tuple, found)) == want


def test_boilerplate_lines_stay_in_their_first_document_only(spark):
    rows = [(i, f"own {i}\n shared \nfew {i % 3}\n\nend", f"site{i % 12}", None, None, None) for i in range(36)]
    rows += [(90, None, "site1", None, None, None), (91, "", None, None, None, None), (None, "shared", "site2", None, None, None)]
    sites = defaultdict(set)
    for _, text, source, *_ in rows[:36]:
        for line in text.split("\n"):
            sites[line.strip()].add(source)
    found = {r.doc_id: r for r in remove_boilerplate(spark.createDataFrame(rows, DOCS)).collect()}
    for doc, text, *_ in rows:
        want = text
        if doc and text:
            want = "\n".join(line for line in text.split("\n") if not line.strip() or len(sites[line.strip()]) < 10)
        assert (found[doc].text, found[doc].component) == (want, None)
    assert found[5].removed_lines == 2


def test_repeated_ids_and_lines_lose_the_right_lines(spark):
    shared = [f"line {i}" for i in range(40)]
    rows = [(i, "\n".join(shared), f"site{i}") for i in range(12)]
    rows += [(20, "own\nline 3\nline 3\n\n line 7 \nlast", "a"), (20, "line 7", "a"), (20, "line 7", "a"), (21, "line 1\nline 2", "a")]
    found = remove_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert Counter((r.doc_id, r.text, r.removed_lines) for r in found if r.doc_id >= 20) == Counter([(20, "own\n\nlast", 3), (20, "", 1), (20, "", 1), (21, "", 2)])
    assert {r.removed_lines for r in found if 0 < r.doc_id < 12} == {40}


def test_benchmark_items_are_found_with_other_values(spark):
    item = "If Anna walks 12 km in 3 hours and then rests for a while how far does Anna walk in the end"
    changed = item.replace("Anna", "Otto").replace("12", "90")
    broken = changed.replace("does Otto", "does Emil")
    filler = " ".join(f"filler{i}" for i in range(25))
    docs = [(1, f"{filler} {item} {filler}"), (2, f"{filler} some {changed}"), (3, f"{filler} {broken}"), (4, filler), (5, None), (6, ""), (None, item)]
    tests = [(7, item), (8, None), (9, "short one"), (7, item)]
    found = contaminated_documents(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(tests, "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(1, 7), (2, 7)]


def leaks(spark, docs: list[str], items: list[str]) -> list[tuple]:
    """Places of documents and of the items found in them; words that no item has surround each document."""
    around = " ".join(f"filler{i}" for i in range(25))
    docs = [(i, f"{around} {text} {around}") for i, text in enumerate(docs)]
    found = contaminated_documents(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    return sorted((r.doc_id, r.item_id) for r in found.collect())


def test_benchmark_items_are_found_with_added_words_and_in_part(spark):
    item = "when Anna walks for hours and then rests for a while how far does Anna walk in the end"
    long = " ".join(f"w{i}" for i in range(80))
    words = long.split()
    docs = [
        item.replace("Anna", "Mary Ann"),
        item.replace("Anna", "Otto Meier", 1).replace("Anna", "Emil Meier"),
        " ".join([*words[:40], "extra", *words[40:]]),
        " ".join(words[30:55]),
        " ".join(words[30:40]),
    ]
    assert leaks(spark, docs, [item, long]) == [(0, 0), (2, 1), (3, 1)]


def test_short_benchmark_items_are_found_at_every_place(spark):
    items = ["nine plain words that stand here in a row", "only five words in all", "Who wrote Hamlet?"]
    docs = [f"{'more ' * k}{item}" for item in items for k in range(4)]
    assert leaks(spark, [*docs, "Who wrote Faust?"], items) == [(i, i // 4) for i in range(12)]


def test_items_of_a_word_or_two_are_reported_and_accuse_no_document(spark):
    items = spark.createDataFrame([(1, "yes"), (2, " Paris "), (3, "New York"), (4, None), (5, "Is Paris in France? yes")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "yes I like Paris and New York"), (2, "so is Paris in France? yes it is")], "doc_id long, text string")
    assert sorted(r.item_id for r in short_items(items).collect()) == [1, 2, 3, 4]
    assert [(r.doc_id, r.item_id) for r in contaminated_documents(docs, items).collect()] == []
    docs = spark.createDataFrame([(1, "yes Paris New York"), (2, "so Is Paris in France? yes it is")], "doc_id long, text string")
    assert [(r.doc_id, r.item_id) for r in contaminated_documents(docs, items).collect()] == [(2, 5)]


def test_benchmark_values_may_stand_next_to_punctuation(spark):
    item = 'a shop sells one bag for $40 and one hat for $15 (3 left) so what does "Anna" pay for both if she gives back $5 after 2 km. of walking'
    changed = item.replace("$40", "$62").replace("$15", "€18,").replace("(3", "(7").replace('"Anna"', "Otto,").replace("$5", "$9").replace("km.", "miles")
    assert leaks(spark, [changed], [item]) == [(0, 0)]


def test_url_verdicts(spark):
    rules = [url_filter.Rule("block", "example.com", "/en/"), url_filter.Rule("allow", "www.example.com", "/en/"), url_filter.Rule("allow", "com", "/")]
    urls = {
        "http://EXAMPLE.com/en/1?x=/": ("example.com", "/en/1", "example.com/en/", "block"),
        "https://www.example.com/en/#a": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://bad.org/a": ("bad.org", "/a", None, "block"),
        "http://new.org": ("new.org", "", None, "allow"),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "z") for i, u in enumerate(urls)], "page_id long, url string, host string")
    outcomes = spark.createDataFrame([("bad.org", 0)] * 60 + [("good.net", 1)] * 60 + [(None, 1), ("x.org", None)], "host string, good int")
    found = url_filter.judge_urls(pages, outcomes, rules).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in found] == list(urls.values())


def test_personal_data_spans(spark):
    # Every address and number here is made up for the test.
    text = "x@y a.b@c.de@f.gh 1.2.3.4.5.6.7.8 300.1.1.1 card 4111 1111 1111 1111 +1 (212) 555-0100 IBAN DE89 3704 0044 0532 0130 00 ftp://me@host.example/x"
    plain = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found = find_personal_data(text)
    assert [s for s in found if s[0] == "email"] == plain
    assert Counter(s[0] for s in found) == {"email": len(plain), "ip": 2, "card": 1, "phone": 1, "account": 1, "address": 1}
    assert find_personal_data(f"{'0' * 5_000}1.2.3.4") == [("ip", 0, 5_007)]
    rows = personal_data(spark.createDataFrame([(1, text), (1, text), (2, None), (None, "")], "doc_id long, text string")).collect()
    assert sorted(len(r.spans) for r in rows) == [0, 0, len(found), len(found)]


def test_hosts_of_pages_like_bad_documents_are_blocked(spark):
    # Readable and junk texts are made up for the test; bad.co.uk has only junk, mixed.co.uk some.
    good = [f"The plain report number {i} tells what people did in the town and why." for i in range(60)]
    junk = [f"BUY ##{i}## $$$ NOW *** || WIN %% {i * 7} !!!" for i in range(60)]
    docs = spark.createDataFrame(list(enumerate(good + junk)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 60)) for i in range(0, 120, 2)] + [(1, None)], "doc_id long, quality int")
    page = "<html><style>p{}</style><!-- # --><script>$$$###</script><p class='x'>{}</p></html>"
    hosts = {"bad.co.uk": junk, "good.co.uk": good, "mixed.co.uk": good[:50] + junk[:10], "": junk[:5]}
    rows = [(f"http://{host}/{i}" if host else None, page.replace("{}", "", 1).replace("{}", text)) for host, texts in hosts.items() for i, text in enumerate(texts)]
    pages = spark.createDataFrame([(i, *row) for i, row in enumerate([*rows, ("http://good.co.uk/", None)])], "page_id long, url string, html string")
    outcomes = url_filter.page_outcomes(pages, docs, labels)
    found = url_filter.judge_urls(pages, outcomes, [], suffixes=["co.uk"]).collect()
    assert len(found) == len(rows) + 1
    assert {r.host for r in found if r.verdict == "block"} == {"bad.co.uk"}
    assert url_filter.page_outcomes(pages, docs, labels.where("quality = 1")).where("good is not null").count() == 0


def luhn(digits: str) -> bool:
    doubled = [int(d) * (2 if i % 2 else 1) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def test_personal_data_matches_its_plain_patterns():
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    patterns = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(part) <= 255 for part in m[0].split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    }
    r = random.Random(3)
    parts = ["4111 1111 1111 1111", "1", "25", "300", ".", "-", " ", "@", "a", "b.c", "+", "(", ")", "é", "55", "0", "\n", "+1 212 555-0100", "me@x.org", "1.2.3.4"]
    for _ in range(4_000):
        text = "".join(r.choices(parts, k=r.randint(1, 25)))
        want = {(kind, *m.span()) for kind, (pattern, good) in patterns.items() for m in re.finditer(pattern, text) if good(m)}
        assert {s for s in find_personal_data(text) if s[0] in patterns} == want, text


def test_secrets_match_their_plain_patterns():
    # Passwords and keys are made up of a few parts each.
    patterns = {
        "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 8),
        "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 16),
        "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 32),
    }
    r = random.Random(4)
    parts = ["password", "Token", "apikey", "API_KEY", "secret", ":", "=", " ", '"', "'", "abcd", "12345678", "AKIA", "QWERTY12", "0123456789abcdef", "z", "é", "\n", "="]
    model = secret_scan.train([], [])
    for _ in range(4_000):
        text = "".join(r.choices(parts, k=r.randint(1, 20)))
        want = {(kind, *m.span()) for kind, (pattern, good) in patterns.items() for m in re.finditer(pattern, text) if good(m)}
        assert {s for s in secret_scan.find_secrets(text, model) if s[0] in patterns} == want, text


def test_random_strings_of_several_forms_are_found_in_documents(spark, small_dir):
    """Keys drawn at random for the test, each put into a stored document; ordinary names and paths stay unmarked."""
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    rows = secret_scan.labelled_strings(docs).collect()
    model = secret_scan.train([x.value for x in rows if x.secret], [x.value for x in rows if not x.secret])
    texts = [x.text for x in docs.orderBy("doc_id").collect()]
    marked = [{s for s in secret_scan.find_secrets(t, model) if s[0] == "random"} for t in texts]
    r = random.Random(11)
    upper, lower, digits = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789"
    for alphabet in (upper + lower + digits, upper + lower + digits + "+/", upper + digits, lower + digits, upper + lower):
        found = 0
        for text, before in zip(texts, marked, strict=True):
            at = text.find(" ") + 1
            key = "".join(r.choices(alphabet, k=r.choice([24, 32, 40])))
            found += bool({s[1:] for s in secret_scan.find_secrets(f"{text[:at]}{key} {text[at:]}", model)} & {(at, at + len(key))})
        assert found >= 0.97 * len(texts)
    names = "src/main/java/org/example/service customer_order_total_index InternationalizationServiceFactoryBean 2024-01-02-backup-of-the-report"
    assert not secret_scan.find_secrets(f"{names} {'-' * 40} {'=-' * 20}", model)
    assert sum(map(bool, marked)) <= 0.02 * len(texts)


def test_quality_counts_match_their_definitions():
    r = random.Random(12)
    parts = ["a", "bb", "é#", "$", " ", " ", "\n", "\n", "\t", "|<", "😀", "a b c", "\u3000", "line one\n"]
    texts = ["".join(r.choices(parts, k=r.randint(0, 60))) for _ in range(3_000)] + [None]
    found = quality.text_counts(text_array(pa.array(texts, pa.string())))
    for text, row in zip(texts, found, strict=True):
        words = WORD.findall(text or "")
        windows = Counter(tuple(words[k : k + 3]) for k in range(len(words) - 2))
        repeated = {k + i for k in range(len(words) - 2) if windows[tuple(words[k : k + 3])] > 1 for i in range(3)}
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        want = [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)]
        assert list(row[:5]) == want, text


def test_secrets_tell_random_strings_from_identifiers():
    # Keys are drawn at random for the test; identifiers are joined words.
    r = random.Random(5)
    letters = secret_scan.ALPHABET[:62]
    keys = ["".join(r.choices(letters, k=32)) for _ in range(400)]
    parts = ["customer", "order", "total", "index", "update", "value2", "report", "page1"]
    names = ["_".join(r.choices(parts, k=4)) for _ in range(400)]
    model = secret_scan.train(keys[:200], names[:200])
    assert np.mean([secret_scan.randomness(model, k) >= secret_scan.MIN_RATIO for k in keys[200:]]) > 0.95
    assert np.mean([secret_scan.randomness(model, n) >= secret_scan.MIN_RATIO for n in names[200:]]) < 0.01
    spans = secret_scan.find_secrets(f"api_key='{keys[0]}' token=short {'0a' * 16} AKIA{'Q' * 12}", model)
    assert Counter(s[0] for s in spans) == {"assign": 1, "hex": 1, "access": 1}


def test_quality_forest_rejects_held_out_junk(spark):
    r = random.Random(7)
    good = [" ".join("".join(r.choices("abcdefghij", k=r.randint(2, 9))) for _ in range(120)) for _ in range(400)]
    junk = [text.upper().replace(" ", "!! ") for text in good[:60]]
    rows = [(i, t) for i, t in enumerate(good + junk)] + [(998, None), (999, "too short"), (None, good[0])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 400)) for i in range(0, 460, 2)] + [(1, None)], "doc_id long, quality int")
    judged = {x.doc_id: x for x in quality.judge_quality(docs, quality.fit_quality(docs, labels)).collect()}
    assert np.mean([judged[i].kept for i in range(1, 400, 2)]) > 0.95
    assert not any(judged[i].kept for i in range(401, 460, 2))
    assert judged[998].base_failed and judged[999].base_failed
    assert quality.fit_quality(docs, labels.where("false")) is None


def test_quality_forest_rejects_mild_junk_next_to_extreme_junk():
    # Counts are drawn at random: 1,000 good texts without symbols, then 60 with three to a word and 60 with two to five words.
    r = np.random.default_rng(1)
    words = r.integers(100, 1_000, 1_120)
    chars, lines = (words * r.normal(5, 0.3, 1_120)).astype(int), 1 + words // r.integers(10, 60, 1_120)
    repeated_lines, repeated_words, digits = (r.binomial(n, p * r.beta(0.3, 6, 1_120)) for n, p in ((lines, 1), (words, 0.9), (chars, 0.3)))
    upper, marks = r.binomial(chars, r.uniform(0.003, 0.023, 1_120)), r.binomial(words, r.uniform(0.06, 0.24, 1_120))
    symbols = (words * np.repeat([0, 3, 0.4], [1_000, 60, 60])).astype(int)
    counts = np.stack([words, chars, symbols, repeated_lines, repeated_words, upper, digits, marks, lines], axis=1)
    forest = quality.fit(counts[::2], np.repeat([1, 0], [500, 60]))
    kept = quality.path_lengths(forest, quality.features(counts[1::2])) >= forest.threshold
    assert kept[:500].mean() > 0.98
    assert not kept[500:].any()


def test_packing_is_complete_and_tight(spark):
    lengths = np.random.default_rng(1).integers(1, 101, 500)
    bins, offsets = first_fit_decreasing(lengths, 100)
    room, want = [], {}
    for i in np.argsort(-lengths, kind="stable"):
        at = next((k for k, left in enumerate(room) if left >= lengths[i]), len(room))
        room += [100] if at == len(room) else []
        want[i] = (at, 100 - room[at])
        room[at] -= lengths[i]
    assert {i: (bins[i], offsets[i]) for i in want} == want

    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = [(1, "The plain, the Plain. THE" * 900), (2, None), (3, ""), (4, "Straße İx don't 12.5, <|endoftext|>"), (4, "again"), (None, "x.")]
    found = pack(spark, spark.createDataFrame(rows, "doc_id long, text string"), path).collect()
    want = Counter()
    for doc, text in rows:
        ids = np.array([*Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        for a in range(0, len(ids), 2048):
            piece = ids[a : a + 2048]
            want[(doc, a, len(piece), zlib.crc32(piece.tobytes()), len(ids))] += 1
    assert Counter(tuple(r)[:5] for r in found) == want
    used = sorted((r.sequence_id, r.offset, r.length) for r in found)
    assert all(b[1] == (a[1] + a[2] if a[0] == b[0] else 0) for a, b in zip(used, used[1:], strict=False))


def test_token_ids_are_those_of_the_tokenizer(monkeypatch):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    r = random.Random(8)
    letters = "aAzZİIıßéÉçÇñ×÷'’.,;-12٣ \t\n\u3000\u0307\u0301\u0958ﬁǅ😀tsrevmld"
    texts = ["TÜRKİYE CUMHURİYETİ.", "<|endoftext|>. <|ENDOFTEXT|>, x<|endoftext|>y.", "", " ", ".,", ",. .,", None]
    texts += ["".join(r.choices(letters, k=r.randint(1, 60))) for _ in range(3_000)]
    texts += [chr(r.randrange(32, 0x3000)) * r.randint(1, 3) + r.choice(["a", "É", ""]) + r.choice(".,") for _ in range(3_000)]
    monkeypatch.setattr(tokens, "REMEMBERED", 2_000)
    monkeypatch.setattr(tokens, "CHUNK_BYTES", 700)
    texts += [" ".join(t or "" for t in texts[k : k + 900]) for k in (0, 3_000)] + ["x" * 2_000]
    found = list(tokens.WordEncoder(path).encode(text_array(pa.array(texts))))
    plain = Tokenizer.from_file(path)
    assert [f.tolist() for f in found] == [plain.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_documents_are_counted_in_flat_token_files(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = [(i, f"{'word ' * (i % 50)}<|endoftext|> {i}") for i in range(300)] + [(500, None), (501, ""), (None, "a b")]
    files = flat_token_files(spark, spark.createDataFrame(rows, "doc_id long, text string").repartition(4), path, block_bytes=70)
    order = files.where("doc_ids is not null").selectExpr("file", "posexplode(doc_ids) as (document, doc_id)")
    found = document_token_counts(spark, files, END).join(order, ["file", "document"]).select("doc_id", "n_tokens").collect()
    plain = Tokenizer.from_file(path)
    assert Counter(map(tuple, found)) == Counter((i, len(plain.encode(t or "", add_special_tokens=False).ids) + 1) for i, t in rows)


def test_token_counts_across_blocks(spark):
    r = random.Random(9)
    rows, want = [], []
    for file, size in (("a", 7), ("b", 1), ("c", 50)):
        ids = [r.choice([5, 6, 7, 8, 9, 0]) for _ in range(3_000)]
        flat = np.array(ids, "<u2").tobytes()
        rows += [(file, k, flat[2 * at : 2 * (at + size)]) for k, at in enumerate(range(0, len(ids), size))]
        ends = [i for i, x in enumerate(ids) if x == 0]
        want += [(file, k, a + 1, b - a) for k, (a, b) in enumerate(zip([-1, *ends], ends, strict=False))]
    rows += [("d", 0, None), ("e", 0, b"")]
    found = document_token_counts(spark, spark.createDataFrame(rows, "file string, block long, content binary"), 0).collect()
    assert sorted(map(tuple, found)) == sorted(want)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], DOCS)
    assert jaccard_join.jaccard_components(spark, docs).count() == 0
    assert substring_dedup.remove_repeated_passages(docs).count() == 0
    assert remove_boilerplate(docs).count() == 0
    assert pack(spark, docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).count() == 0
    assert contaminated_documents(docs, spark.createDataFrame([], "item_id long, text string")).count() == 0
    assert url_filter.judge_urls(spark.createDataFrame([], "page_id long, url string"), spark.createDataFrame([], "host string, good int"), []).count() == 0
