"""Find personal data: fixed patterns, plus spans learned from weak labels.

E-mail addresses, IP addresses, card numbers and phone numbers follow exact
rules.  Other private strings (credentials, account numbers, identity numbers)
have no fixed form.  For those, several labelers look at every token that holds
a digit: patterns, a gazetteer of field names and key prefixes, and the context.
Each may vote for, against or not at all.  Expectation-maximisation estimates
how reliable every labeler is from the way votes agree over all documents, and
the resulting beliefs train the classifier that decides on each span.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.sources.scratch import materialize

KINDS = ("email", "ip", "card", "phone")
LEARNED_KIND = "private"
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]")


def _emails(text: str):
    """Matches of local@domain, found from each @ outwards."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            yield start, free
        at = text.find("@", max(at + 1, free))


def passes_luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(2 * int(d) - 9 * (d > "4") for d in even)) % 10 == 0


def _is_byte(digits: str) -> bool:
    digits = digits.lstrip("0")  # may be thousands of zeros
    return len(digits) < 4 and int(digits or 0) <= 255


def exact_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind number, start, end) of all fixed patterns, by kind and start."""
    spans = [(0, a, b) for a, b in _emails(text)]
    spans += [(1, *m.span()) for m in _IP.finditer(text) if all(_is_byte(p) for p in m.groups())]
    for m in _CARD.finditer(text):
        digits = _NOT_DIGIT.sub("", m[0])
        if 16 <= len(digits) <= 19 and passes_luhn(digits):
            spans.append((2, *m.span()))
    spans += [(3, *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_NOT_DIGIT.sub("", m[0])) <= 15]
    return spans


# --- labelers and features of other tokens ---------------------------------------------

_TOKEN = re.compile(r"(?<!\S)(?=[^\s0-9]*+[0-9])\S{6,}+")
_FIELD = re.compile(r"^([A-Za-z_-]{2,20})[=:](?=.)")
_KEY = re.compile(r"[A-Z0-9]{16,}|[0-9a-f]{16,}|[A-Za-z0-9_-]{24,}")
_NUMBER = re.compile(r"[vV]?[0-9]{1,3}(?:[.,:/-][0-9]+)*[.,;:%)]*|[0-9.,-]+[.,;:%)]*")
#: Field names that introduce credentials and account or identity numbers.
FIELD_NAMES = frozenset("password passwd pwd pass secret token key apikey api_key auth pin iban account ssn passport license_key".split())
#: First letters of widely used access keys, and of account numbers by country.
KEY_PREFIXES = ("AKIA", "ASIA", "ghp_", "gho_", "xoxb-", "xoxp-", "sk-", "pk_", "sk_", "eyJ", "AIza", "DE", "FR", "ES", "GB")
LABELERS = ("key_pattern", "field_name", "key_prefix", "words_before", "plain_number", "mostly_letters")
FEATURES = ("long", "very_long", "assigned", "digits_third", "digits_most", "one_case", "after_field_word", "near_exact_span")


def _view(text: str, start: int, token: str, exact_starts: np.ndarray) -> tuple[int, int]:
    """Votes (base 3: none, for, against) and features (bits) of a token."""
    field = _FIELD.match(token)
    value = token[field.end():] if field else token
    digits = sum(c.isdigit() for c in value) / max(1, len(value))
    before = re.findall(r"[a-z_]+", text[max(0, start - 30):start].lower())[-2:]
    introduced = any(w in FIELD_NAMES for w in before)
    number = bool(_NUMBER.fullmatch(value))
    votes = (1 if _KEY.fullmatch(value.strip("\"'.,;")) else 0,
             1 if field and field[1].lower() in FIELD_NAMES else 0,
             1 if value.startswith(KEY_PREFIXES) and len(value) >= 16 else 0,
             1 if introduced else 0,
             2 if number else 0,
             2 if digits < 0.1 or len(value) < 8 else 0)
    next_span = np.searchsorted(exact_starts, start - 79)
    near = next_span < len(exact_starts) and exact_starts[next_span] < start + 80
    features = (len(value) >= 12, len(value) >= 18, bool(field), digits >= 1 / 3, digits >= 0.9,
                value == value.upper() or value == value.lower(), introduced, bool(near))
    return sum(v * 3 ** i for i, v in enumerate(votes)), sum(f << i for i, f in enumerate(features))


def other_tokens(text: str, exact: list[tuple[int, int, int]]) -> list[tuple[int, int, int, int]]:
    """(start, end, votes, features) of tokens with a digit that touch no exact span."""
    out, starts = [], np.sort(np.array([a for _, a, _ in exact], int))
    taken = sorted((a, b) for _, a, b in exact)
    at = 0
    for m in _TOKEN.finditer(text):
        while at < len(taken) and taken[at][1] <= m.start():
            at += 1
        if at == len(taken) or taken[at][0] >= m.end():
            out.append((*m.span(), *_view(text, m.start(), m[0], starts)))
    return out


def learn_spans(counts: pd.DataFrame, rounds: int = 50) -> set[int]:
    """The feature patterns that the classifier takes for private data.

    ``counts(votes, features, n)`` says how often each combination occurred.
    Labelers are taken to err independently: the expectation step gives every
    vote pattern the probability of being private, the maximisation step counts
    how often each labeler votes how in either class.  A logistic regression on
    the features then learns those probabilities, weighted by n.
    """
    if counts.empty:
        return set()
    votes = counts.votes.to_numpy()[:, None] // 3 ** np.arange(len(LABELERS)) % 3
    n = counts.n.to_numpy(float)
    belief = np.clip(0.5 + 0.3 * ((votes == 1).sum(1) - (votes == 2).sum(1)) - 0.2, 0.05, 0.95)
    for _ in range(rounds):
        odds = np.log(((belief * n).sum() + 1) / (((1 - belief) * n).sum() + 1)) * np.ones(len(n))
        for k in range(len(LABELERS)):
            # a labeler is never taken to be worse than chance, which keeps the classes apart
            rates = np.array([[(w * (votes[:, k] == v)).sum() + 1 for v in range(3)] for w in (belief * n, (1 - belief) * n)])
            rates = np.log(rates / rates.sum(1, keepdims=True))
            gain = rates[0] - rates[1]
            odds += np.array([gain[0], max(gain[1], 0), min(gain[2], 0)])[votes[:, k]]
        belief = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    bits = (counts.features.to_numpy()[:, None] >> np.arange(len(FEATURES)) & 1).astype(float)
    x = np.column_stack([np.ones(len(n)), bits])
    weights, ridge = np.zeros(x.shape[1]), np.eye(x.shape[1])
    for _ in range(25):  # Newton steps
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        hessian = (x * (n * np.maximum(p * (1 - p), 1e-6))[:, None]).T @ x + ridge
        step = np.linalg.solve(hessian, x.T @ (n * (belief - p)) - weights)
        weights += step * min(1.0, 4 / (np.abs(step).max() + 1e-9))
    return set(counts.features[x @ weights > 0].tolist())


def find_personal_data(docs: DataFrame) -> DataFrame:
    """(doc_id, n_email, n_ip, n_card, n_phone, base, spans) for every row of ``docs``.

    ``base`` lists the exact spans as kind:start:end, by kind and start, with
    offsets in code points and the end exclusive; ``spans`` adds the learned
    ones, of kind ``private``.  Counts are of exact spans.  Null texts are
    empty, repeated rows come back once each, and other columns are ignored.
    """
    schema = "doc_id long, kinds array<int>, base string, other array<struct<start:int,end:int,votes:int,features:int>>"

    def scan(batches):
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.doc_id.astype(object), batch.text):
                exact = exact_spans(text) if text else []
                rows.append((None if pd.isna(doc_id) else int(doc_id), [k for k, _, _ in exact],
                             ",".join(f"{KINDS[k]}:{a}:{b}" for k, a, b in exact),
                             [dict(zip(("start", "end", "votes", "features"), o)) for o in other_tokens(text or "", exact)]))
            yield pd.DataFrame(rows, columns=["doc_id", "kinds", "base", "other"]).astype({"doc_id": "Int64"})

    found = materialize(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(scan, schema))
    # at most 3^labelers x 2^features combinations, however many documents there are
    counts = (found.select(F.explode("other").alias("o")).groupBy("o.votes", "o.features")
              .agg(F.count(F.lit(1)).alias("n")).orderBy("votes", "features").toPandas())
    private = F.array(*[F.lit(int(f)) for f in sorted(learn_spans(counts))]).cast("array<int>")
    learned = F.transform(F.filter("other", lambda o: F.array_contains(private, o["features"])),
                          lambda o: F.concat_ws(":", F.lit(LEARNED_KIND), o["start"], o["end"]))
    counted = [F.size(F.array_compact(F.transform("kinds", lambda k: F.when(k == number, k)))).cast("long").alias(f"n_{kind}")
               for number, kind in enumerate(KINDS)]
    return found.select("doc_id", *counted, "base", F.concat_ws(",", F.nullif("base", F.lit("")), learned).alias("spans"))
