"""Secrets in texts: fixed patterns, and passwords told from ordinary words by what they cost to guess.

A value that follows a word like ``password`` or ``passphrase`` is split into dictionary words,
dates, repeats, keyboard walks and single characters such that the product of the guesses for
all parts is least.  If even that cheapest split takes too many guesses, the value is a secret.
The dictionary holds the words that guessers try first and the words that the documents share.
"""

from __future__ import annotations

import math
import re

from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelane.llm.bm25 import term_holders
from carelane.llm.frames import checkpointed
from carelane.llm.spans import Span, find_in_texts, masked, overlaps

KINDS = ["assign", "access", "hex", "password"]
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
CONTEXT = re.compile(
    r"""(?<![a-z0-9])(?:pass(?:word|wd|phrase|code)?|pwd|secret|token|credentials?|(?:api|access|private)[ _-]?key)["']?"""
    r"""(?:\s{0,3}(?:[:=]|->)\s{0,3}|\s{1,3}(?:is|was)\s{1,3})["'`]?([^\s"'`<>,;]{6,})""", re.ASCII | re.IGNORECASE)
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff]")  # scripts that put no spaces between words
CUES = ("pass", "pwd", "secret", "token", "credential", "api", "access", "private")
STRONG = 10.0  # log10 of the guesses from which a value counts as a secret

# Words that guessers try first, most common first.
COMMON_WORDS = (
    "password pass admin login user welcome master secret token key letmein qwerty dragon monkey football baseball "
    "iloveyou love sunshine princess shadow superman batman trustno test guest root hello freedom whatever ninja "
    "michael jordan charlie thomas daniel jessica michelle ashley summer winter spring autumn january february march "
    "april june july august september october november december monday tuesday wednesday thursday friday saturday "
    "sunday computer internet server system default changeme change example sample demo temp office company home "
    "house family baby angel lovely flower soccer hockey tiger lion eagle wolf horse cheese cookie pepper ginger "
    "orange apple banana purple yellow green silver golden black white blue red star money lucky magic power happy "
    "forever friend thunder killer hunter ranger access private public important required correct wrong invalid "
    "missing empty null none true false value string number string here this that with your their same new old the "
    "and for you not"
).split()
KEY_ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "abcdefghijklmnopqrstuvwxyz")
LOOKALIKES = str.maketrans("01345$@7!", "oieassati")
DATE = re.compile(r"(?:(?:19|20)\d\d([-/._]?)(?:0[1-9]|1[0-2])\1(?:0[1-9]|[12]\d|3[01])"
                  r"|(?:0?[1-9]|[12]\d|3[01])([-/._]?)(?:0?[1-9]|1[0-2])\2(?:19|20)\d\d|(?:19|20)\d\d)", re.ASCII)

RANKS = {word: rank for rank, word in reversed(list(enumerate(COMMON_WORDS, 1)))}
LONGEST_WORD = 32  # letters
DICTIONARY_SIZE = 50_000  # words at most that are taken from the documents
LEAST_HOLDERS = 5  # documents that share a word of the dictionary, so that a secret of one document is none
NEXT_KEY = {(a, b) for row in KEY_ROWS for line in (row, row[::-1]) for a, b in zip(line, line[1:])}


def shared_words(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> Broadcast[dict[str, int]]:
    """Ranks of the words that most documents hold, and of those that guessers try first, for every task.

    Words count from all documents, but not where they follow a word like ``password``: a secret that many
    documents share must not become a word.  Where more than ``DICTIONARY_SIZE`` are shared, the least number of
    documents rises until the rest fits.
    """
    elsewhere = F.regexp_replace(F.col(text).cast("string"), F.lit(f"(?i){CONTEXT.pattern}"), F.lit(" "))
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), elsewhere.alias("text"))
    ordinary = F.col("term").rlike(r"^\p{L}+(-\p{L}+)*$") & F.char_length("term").between(3, LONGEST_WORD)
    words = checkpointed(term_holders(rows).where(ordinary).where(F.col("held") >= LEAST_HOLDERS)
                         .select("term", "held", F.floor(8 * F.log2("held")).alias("level")))
    least, size = math.inf, 0
    for level, n in sorted(words.groupBy("level").count().collect(), reverse=True):
        size += n
        if size > DICTIONARY_SIZE:
            break
        least = level
    kept = words.where(F.col("level") >= F.lit(least)).select("term", "held").collect()
    ranks = {r.term: rank for rank, r in enumerate(sorted(kept, key=lambda r: (-r.held, r.term)), 1)}
    return docs.sparkSession.sparkContext.broadcast(ranks | {w: min(rank, ranks.get(w, rank)) for w, rank in RANKS.items()})


def _one_character(c: str) -> float:
    return math.log10(10 if c.isdigit() else 26 if c.isalpha() and c.isascii() else 33)


def guess_cost(value: str, enough: float = math.inf, ranks: dict[str, int] = RANKS) -> float:
    """Log10 of the guesses for the cheapest split of ``value`` into guessable parts.

    Stops once every way to go on costs ``enough`` already, so a long value costs no more than a
    short one.
    """
    lower, n = value.lower(), len(value)
    if len(lower) != n:
        lower = value
    plain = lower.translate(LOOKALIKES)
    best = [0.0] + [math.inf] * n
    reach = LONGEST_WORD

    def offer(end: int, cost: float) -> None:
        nonlocal reach
        best[end], reach = min(best[end], cost), max(reach, end)

    for i in range(n):
        so_far = best[i]
        if so_far >= enough and min(best[i:reach + 1]) >= enough:
            return enough
        offer(i + 1, so_far + _one_character(value[i]))
        for end in range(i + 3, min(n, i + LONGEST_WORD) + 1):
            for form, extra in ((lower[i:end], 0.0), (plain[i:end], 0.6)):
                if form in ranks:
                    capitals = 0.0 if value[i:end].islower() else 0.5
                    offer(end, so_far + math.log10(ranks[form] + 1) + extra + capitals)
        if date := DATE.match(value, i):
            offer(date.end(), so_far + (2.1 if date.end() - i == 4 else 4.7))
        walk = i + 1
        while walk < n and (lower[walk - 1], lower[walk]) in NEXT_KEY:
            walk += 1
        if walk - i >= 3:
            offer(walk, so_far + math.log10(2 * 47 * (walk - i)))
        for unit in (1, 2, 3, 4):
            end = i + unit
            while end < n and value[end] == value[end - unit]:
                end += 1
            if end - i >= max(3, 2 * unit):
                offer(end, so_far + sum(map(_one_character, value[i:i + unit])) + math.log10(end - i))
    return min(best[n], enough)


def find_secrets(text: str, ranks: dict[str, int] = RANKS) -> list[Span]:
    """All secrets of a text: matches of the fixed patterns, and strong passwords outside of these.

    Links are no passwords, and neither is text in a script without spaces, which cannot be told from a sentence.
    """
    found = [Span("access", *m.span(), True) for m in ACCESS.finditer(text) if m.end() - m.start() >= 16]
    found += [Span("hex", *m.span(), True) for m in HEX.finditer(text)]
    lower = text.lower()
    if any(cue in lower for cue in CUES):
        found += [Span("assign", *m.span(), True) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
        found += [Span("password", *m.span(1), False) for m in CONTEXT.finditer(text)
                  if not overlaps(*m.span(1), found) and "://" not in m[1] and not UNSPACED.search(m[1])
                  and guess_cost(m[1], STRONG, ranks) >= STRONG]
    return found


def scan_secrets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Columns ``doc_id`` and ``spans`` for every document; a null text has none, repeated rows are scanned each."""
    words = shared_words(docs, doc_id, text)
    return find_in_texts(docs, lambda t: find_secrets(t, words.value), doc_id, text)


def without_secrets(text: Column, words: Broadcast[dict[str, int]] | None = None) -> Column:
    """The text with every secret masked; ``words`` are the ``shared_words`` of the documents."""
    return masked(text, lambda t: find_secrets(t, words.value if words else RANKS))
