"""Find secrets: by the forms they usually have, and by looking random.

Two Markov models give the chance of each character after the one before it:
one for random strings such as keys, one for ordinary identifiers. A long
string that the first model explains much better than the second is reported
even where no known form fits. Labelled secrets are few and often of one form, so
the first model also learns from strings drawn at random over the usual alphabets
of keys, and the second from names that are joined to paths and identifiers.
"""

from __future__ import annotations

import re
import string
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanworks.llm.spans import Span, mark_spans

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "random")

ASSIGN = re.compile(r"""(?:(?i:password|passwd|secret|token|api_?key))["']?\x20*+[:=]\x20*+["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}")
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-."
INDEX = np.full(128, len(ALPHABET), dtype=np.int64)
INDEX[[ord(c) for c in ALPHABET]] = np.arange(len(ALPHABET))

KEY_ALPHABETS = (string.ascii_letters + string.digits, string.ascii_uppercase + string.digits, string.ascii_lowercase + string.digits)
KEYS = 300  # random strings drawn from each of these
PRIOR = 5.0  # pairs that a character's neighbours must outnumber to be believed
LEAST_VARIED = 8  # different characters that a random string of CANDIDATE's length has
SAMPLE = 5_000  # labelled strings of each kind that the models are trained on
SAMPLE_TEXTS = 1_000  # documents, or about so many, that ordinary words are taken from
MIN_RATIO = 1.0  # log-likelihood ratio per character from which a string counts as random


def _codes(value: str) -> np.ndarray:
    return INDEX[np.minimum(np.frombuffer(value.encode("ascii", "replace"), dtype=np.uint8), 127)]


def train(random: list[str], ordinary: list[str]) -> np.ndarray:
    """Log-likelihood ratio of each pair of neighbouring characters, random against ordinary.

    Where a character was hardly ever seen, what follows it is taken to be as
    frequent as it is elsewhere. Few or no samples give a weak model and not an error.
    """
    draw = np.random.default_rng(0)
    keys = ["".join(draw.choice(list(alphabet), 32)) for alphabet in KEY_ALPHABETS for _ in range(KEYS)]
    joined = [mark.join(pair) for mark in "/_-" for pair in pairwise(ordinary)]
    size = len(ALPHABET) + 1

    def chances(values: list[str]) -> np.ndarray:
        counts = np.zeros((size, size))
        for value in values:
            codes = _codes(value)
            np.add.at(counts, (codes[:-1], codes[1:]), 1)
        single = counts.sum(axis=0) + 1
        return (counts + PRIOR * single / single.sum()) / (counts.sum(axis=1, keepdims=True) + PRIOR)

    return np.log(chances(random + keys)) - np.log(chances(ordinary + joined))


def randomness(model: np.ndarray, value: str) -> float:
    """Mean log-likelihood ratio per character: above 0 speaks for a random string."""
    codes = _codes(value)
    return float(model[codes[:-1], codes[1:]].mean()) if len(codes) > 1 else 0.0


def find_secrets(text: str, model: np.ndarray) -> list[Span]:
    """Spans of all kinds in one text. A random string within a span of a known form is not reported again."""
    spans: list[Span] = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[1]) >= 8]
    spans += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    spans += [("hex", *m.span()) for m in HEX.finditer(text)]
    known, at, reach = sorted((a, b) for _, a, b in spans), 0, 0
    for m in CANDIDATE.finditer(text):
        while at < len(known) and known[at][0] < m.end():
            reach = max(reach, known[at][1])
            at += 1
        if reach <= m.start() and len(set(m[0])) >= LEAST_VARIED and randomness(model, m[0]) >= MIN_RATIO:
            spans.append(("random", *m.span()))
    return spans


def labelled_strings(docs: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """Strings labelled by their context: values of secret assignments (1) and ordinary long words (0).

    At most ``sample`` of each, chosen by hash: secrets among all documents that
    assign one, words among about SAMPLE_TEXTS documents chosen by hash from all.
    """
    cue = r"""(?i)(?:secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_=-]{16,})"""
    secret = docs.where(F.col("text").rlike(cue)).select(F.explode(F.regexp_extract_all("text", F.lit(cue), F.lit(1))).alias("value"))
    share = min(1.0, SAMPLE_TEXTS / max(docs.count(), 1))
    some = docs.where(F.xxhash64("doc_id", "text") <= int((share - 0.5) * 2**64) - 1).select("text")  # every task picks its own
    word = some.select(F.explode(F.regexp_extract_all("text", F.lit(r"(?<!\S)([A-Za-z_-]{8,})(?!\S)"), F.lit(1))).alias("value"))
    pick = [
        table.distinct().orderBy(F.xxhash64("value"), "value").limit(sample).withColumn("secret", F.lit(label))
        for table, label in ((secret, 1), (word, 0))
    ]
    return pick[0].union(pick[1])


def secrets(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """Mark secrets in every document.

    ``docs`` has ``doc_id`` and ``text``. ``labelled`` has ``value`` and
    ``secret`` (1 or 0) and must fit on the driver, as ``labelled_strings``
    does; other columns are ignored. Returns one row per input row with
    ``doc_id`` and ``spans``, a list of (kind, start, end) in code points,
    sorted by start. Kinds: ``assign``, a value given to a password, token or key;
    ``access``, an access key id; ``hex``, 32 or more hexadecimal digits;
    ``random``, another string that looks random. Null and empty texts have no
    spans. Repeated rows and null ids are handled row by row. Without labelled strings,
    the models only know that random strings are spread evenly.
    """
    rows = labelled.where("value is not null").select("value", "secret").collect()
    model = train([r.value for r in rows if r.secret], [r.value for r in rows if not r.secret])
    return mark_spans(docs, lambda text: find_secrets(text, model), KINDS)
