"""Personal data in texts, found by weak supervision.

Fixed patterns find e-mail addresses, IP addresses, card and phone numbers; these always count.
Looser patterns propose more candidates: local phone numbers, spelled-out addresses, names.  Several
labelers (form, gazetteer, context, surroundings) vote on every candidate of the corpus for or
against, or abstain.  Expectation-maximisation estimates from the votes alone how reliable each
labeler is and how likely each candidate is personal; a logistic classifier learns that from the
votes and the kind, and decides.  Only counts of vote patterns, of which there are a few hundred,
leave the executors.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelane.llm.frames import checkpointed, map_texts

KINDS = ["email", "ip", "card", "phone", "local_phone", "spelled_email", "name"]

LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
LOCAL_PHONE = re.compile(r"(?<![\w+.-])(?:\([0-9]{2,5}\)\x20?|0[0-9]{1,4}[\x20/-])[0-9]{3,4}[\x20-]?[0-9]{3,5}(?![\w-])", re.ASCII)
SPELLED = re.compile(r"[A-Za-z0-9._-]{2,40}\x20?(?:\(at\)|\[at\]|\{at\})\x20?[A-Za-z0-9-]{2,40}(?:\x20?(?:\.|\(dot\)|\[dot\]|\{dot\})\x20?[A-Za-z0-9-]{2,20})+")
NAME = re.compile(r"(?:\b(?:Mr|Mrs|Ms|Dr|Prof|Herr|Frau|Mme|Monsieur|Madame|Señora?|Sra?)\.?|[Nn]ame(?:\x20is|:)|[Cc]ontact:)\x20([^\W\d_][\w'-]+(?:\x20[^\W\d_][\w'-]+)?)")

# Given names common in the languages of the corpus, mail providers, and dialling prefixes.
GAZETTEER = {
    "name": set("james john robert michael william david mary patricia jennifer linda elizabeth susan thomas daniel anna maria "
                "peter hans klaus ursula karin jean pierre marie jacques sophie claire juan carlos jose luis carmen lucia".split()),
    "mail": {"gmail", "yahoo", "hotmail", "outlook", "example", "icloud", "web", "gmx", "orange", "free"},
    "dial": {"+1", "+33", "+34", "+44", "+49"},
}
FOR = re.compile(r"call|phone|tel|mobile|fax|mail|contact|reach|write|card|visa|address|name|from|user|login|ip\b", re.IGNORECASE)
AGAINST = re.compile(r"version|page|isbn|order|invoice|figure|chapter|section|total|release|build|part\b|serial", re.IGNORECASE)


def _passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost non-overlapping addresses, found from their at signs so that long words cost no more than short ones."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and LOCAL.match(text, start - 1):
            start -= 1
        host = DOMAIN.match(text, at + 1) if start < at else None
        if host:
            yield start, host.end()
        free = host.end() if host else at + 1
        at = text.find("@", free)


def propose(text: str) -> Iterator[tuple[str, int, int, bool]]:
    """All candidates of a text: kind, start, end, and whether a fixed pattern decides."""
    yield from (("email", a, b, True) for a, b in find_emails(text))
    if any(d in text for d in "0123456789"):
        yield from (("ip", *m.span(), True) for m in IP.finditer(text)
                    if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")))
        for m in CARD.finditer(text):
            digits = re.sub("[ -]", "", m[0]) if m.end() - m.start() <= 40 else ""
            if 12 <= len(digits) <= 19 and _passes_luhn(digits):
                yield "card", *m.span(), True
        yield from (("phone", *m.span(), True) for m in PHONE.finditer(text) if 9 <= sum(c.isdigit() for c in m[0]) <= 15)
        yield from (("local_phone", *m.span(), False) for m in LOCAL_PHONE.finditer(text)
                    if "+" not in text[max(0, m.start() - 6):m.start()])
    if "at)" in text or "at]" in text or "at}" in text:
        yield from (("spelled_email", *m.span(), False) for m in SPELLED.finditer(text))
    yield from (("name", *m.span(1), False) for m in NAME.finditer(text))


def by_form(kind: str, value: str, before: str, after: str) -> int:
    """Whether the value is written the way such data usually is."""
    if kind == "name":
        return 1 if all(w[:1].isupper() and w[1:].islower() for w in value.split()) else -1
    digits = re.sub(r"\D", "", value)
    return -1 if digits and len(set(digits)) <= 2 else 1


def by_gazetteer(kind: str, value: str, before: str, after: str) -> int:
    """Whether a known name, mail provider or dialling prefix is part of it."""
    if kind == "name":
        return int(any(w.lower() in GAZETTEER["name"] for w in value.split()))
    if "email" in kind:
        return int(any(w in GAZETTEER["mail"] for w in re.split(r"\W+", value.lower())))
    return int(kind == "phone" and value.split(" ")[0] in GAZETTEER["dial"])


def by_context(kind: str, value: str, before: str, after: str) -> int:
    """Whether the words before it announce personal data, or a number of another sort."""
    return -1 if AGAINST.search(before) else int(bool(FOR.search(before)))


def by_surroundings(kind: str, value: str, before: str, after: str) -> int:
    """Whether it stands free, or inside a longer number, path or formula."""
    return -1 if before[-1:] in tuple("/=#_-.") or after[:1] in tuple("/=#_%") else 1


LABELERS = (by_form, by_gazetteer, by_context, by_surroundings)


def vote_pattern(kind: str, text: str, start: int, end: int) -> int:
    """Kind and votes as one number."""
    before, after = text[max(0, start - 24):start], text[end:end + 4]
    pattern = KINDS.index(kind)
    for labeler in LABELERS:
        pattern = 3 * pattern + labeler(kind, text[start:end], before, after) + 1
    return pattern


def read_patterns(patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Kind and votes (0 against, 1 abstained, 2 for) of each pattern."""
    votes = np.stack([patterns // 3 ** i % 3 for i in reversed(range(len(LABELERS)))], axis=1)
    return patterns // 3 ** len(LABELERS), votes


def estimate(votes: np.ndarray, counts: np.ndarray, rounds: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation: how likely each pattern is personal, and each labeler's vote shares by truth.

    Labelers count as independent given the truth.  The start trusts the majority, which also fixes
    which of the two classes is which.
    """
    likely = 1 / (1 + np.exp(-(votes - 1).sum(axis=1)))
    for _ in range(rounds):
        weight = np.stack([(1 - likely) * counts, likely * counts])
        shares = np.stack([[(weight * (votes[:, j] == v)).sum(axis=1) + 0.5 for v in range(3)] for j in range(votes.shape[1])])
        shares /= shares.sum(axis=1, keepdims=True)
        prior = (weight.sum(axis=1) + 1) / (counts.sum() + 2)
        joint = np.log(prior) + sum(np.log(shares[j, votes[:, j]]) for j in range(votes.shape[1]))
        likely = 1 / (1 + np.exp(np.clip(joint[:, 0] - joint[:, 1], -50, 50)))
    return likely, shares


def learn_classifier(patterns: np.ndarray, counts: np.ndarray, steps: int = 2000) -> np.ndarray:
    """Probability per pattern from a logistic model of kind and votes, fitted to the estimated truth."""
    if not len(patterns):
        return np.zeros(0)
    kind, votes = read_patterns(patterns)
    likely, _ = estimate(votes, counts)
    inputs = np.concatenate([np.eye(len(KINDS))[kind], *[np.eye(3)[votes[:, j]] for j in range(votes.shape[1])]], axis=1)
    weights, share = np.zeros(inputs.shape[1]), counts / counts.sum()
    for _ in range(steps):
        error = (1 / (1 + np.exp(-inputs @ weights)) - likely) * share
        weights -= 2.0 * (inputs.T @ error + 1e-4 * weights)
    return 1 / (1 + np.exp(-inputs @ weights))


def scan_personal_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", least: float = 0.5) -> DataFrame:
    """Columns ``doc_id`` and ``spans`` (kind, start, end, base) for every document.

    Spans of the fixed patterns are marked ``base`` and always kept; other candidates are kept from
    probability ``least``.  A null text has no spans; repeated rows are scanned and counted each.
    """
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [[{"kind": k, "start": a, "end": b, "base": base, "pattern": vote_pattern(k, t, a, b)} for k, a, b, base in propose(t)]
                 if t else [] for t in batch.column(1).to_pylist()]
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("base", pa.bool_()), ("pattern", pa.int32())]))
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, kind)], ["doc_id", "spans"])

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    schema = "doc_id long, spans array<struct<kind:string,start:int,end:int,base:boolean,pattern:int>>"
    candidates = checkpointed(map_texts(rows, "text", run, schema))
    counted = candidates.select(F.explode("spans.pattern").alias("pattern")).groupBy("pattern").count().orderBy("pattern").toPandas()
    patterns = counted["pattern"].to_numpy(dtype=np.int64)
    personal = patterns[learn_classifier(patterns, counted["count"].to_numpy(dtype=float)) >= least]
    accepted = F.array(*[F.lit(int(p)) for p in personal]).cast("array<int>")
    kept = F.filter("spans", lambda s: s["base"] | F.array_contains(accepted, s["pattern"]))
    return candidates.select("doc_id", F.transform(kept, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["base"].alias("base"))).alias("spans"))
