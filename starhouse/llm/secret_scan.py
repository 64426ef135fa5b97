"""Find secrets: fixed patterns, plus strings whose format is that of known credentials.

Assigned passwords and tokens, access keys and long hexadecimal strings follow
exact rules.  Their values are labelled credentials, from which the formats are
inferred: the values of each kind form a prefix tree, and states whose
statistics are compatible are merged until a small probabilistic automaton is
left.  Every other string that mixes letters and digits is then scored: it is a
secret if the best format makes it much likelier than the automaton of ordinary
strings does.  That one is learned from strings that fit no format, so that
many bare credentials in the texts do not pass for ordinary.
"""

from __future__ import annotations

import math
import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.llm.memo import Memo
from starhouse.sources.scratch import materialize

KINDS = ("assign", "access", "hex")
LEARNED_KIND = "format"
ORDINARY = "ordinary"
VALUE = r"[A-Za-z0-9+/_.=-]"
_ASSIGN = re.compile(rf"""(?ai)(?:password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?({VALUE}++)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]++")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}+")
#: Strings that may be secrets: at least 12 characters of a value, with a letter and a digit among them.
_CANDIDATE = re.compile(rf"(?<!{VALUE})(?=[A-Za-z+/_.=-]*+[0-9])(?=[0-9+/_.=-]*+[A-Za-z]){VALUE}{{12,}}+")
#: Number of different characters that a value may hold.
ALPHABET = 68


def exact_spans(text: str) -> list[tuple[int, int, int, str]]:
    """(start, kind number, end, credential) of all fixed patterns, in that order."""
    spans = [(m.start(), 0, m.end(), m[1]) for m in _ASSIGN.finditer(text) if len(m[1]) >= 8]
    spans += [(m.start(), 1, m.end(), m[0]) for m in _ACCESS.finditer(text) if len(m[0]) >= 16]
    spans += [(m.start(), 2, m.end(), m[0]) for m in _HEX.finditer(text)]
    return sorted(spans)


def other_strings(text: str, exact: list[tuple[int, int, int, str]]) -> list[tuple[int, int, str]]:
    """(start, end, string) of the candidates that touch no exact span."""
    out, at, reach = [], 0, 0
    for m in _CANDIDATE.finditer(text):
        while at < len(exact) and exact[at][0] < m.end():
            reach = max(reach, exact[at][2])
            at += 1
        if reach <= m.start():
            out.append((*m.span(), m[0]))
    return out


class Automaton:
    """A probabilistic automaton inferred from example strings.

    The examples form a prefix tree.  Its states are visited from the root, the
    most frequent first.  A state is merged into an earlier one if, there and
    all the way below, the shares of strings that end or go on with each
    character differ by no more than chance allows (Hoeffding's bound at
    ``doubt``); otherwise it stays a state of its own.
    """

    def __init__(self, examples: list[str], doubt: float = 0.05):
        self.moves: list[dict[str, list[int]]] = [{}]  # character: [strings that took it, next state]
        self.visits, self.ends = [0], [0]
        self.slack = math.sqrt(0.5 * math.log(2 / doubt))
        for example in examples:
            state = 0
            self.visits[0] += 1
            for character in example:
                move = self.moves[state].setdefault(character, [0, len(self.moves)])
                if move[1] == len(self.moves):
                    self.moves.append({})
                    self.visits.append(0)
                    self.ends.append(0)
                move[0] += 1
                state = move[1]
                self.visits[state] += 1
            self.ends[state] += 1
        self._merge_states()
        # what the least likely example needs per character, and a twentieth more
        self.typical = 1.05 * max(self.bits(e) / (len(e) + 1) for e in examples)

    def fits(self, string: str) -> bool:
        """Whether the string is about as likely as the examples were."""
        return self.bits(string) / (len(string) + 1) <= self.typical

    def _merge_states(self) -> None:
        settled = [0]
        while True:
            border = [(-self.visits[move[1]], state, character) for state in settled
                      for character, move in self.moves[state].items() if move[1] not in settled]
            if not border:
                break
            _, state, character = min(border)
            new = self.moves[state][character][1]
            twin = next((old for old in settled if self._compatible(old, new)), None)
            if twin is None:
                settled.append(new)
            else:
                self.moves[state][character][1] = twin
                self._fold(twin, new)

    def _compatible(self, a: int, b: int) -> bool:
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            n, m = self.visits[a], self.visits[b]
            if not n or not m:
                continue
            bound = self.slack * (n ** -0.5 + m ** -0.5)
            if abs(self.ends[a] / n - self.ends[b] / m) > bound:
                return False
            for character in self.moves[a].keys() | self.moves[b].keys():
                x, y = self.moves[a].get(character), self.moves[b].get(character)
                if abs((x[0] if x else 0) / n - (y[0] if y else 0) / m) > bound:
                    return False
                if x and y:
                    pairs.append((x[1], y[1]))
        return True

    def _fold(self, into: int, tree: int) -> None:
        pairs = [(into, tree)]
        while pairs:
            a, b = pairs.pop()
            self.visits[a] += self.visits[b]
            self.ends[a] += self.ends[b]
            for character, (n, state) in self.moves[b].items():
                move = self.moves[a].get(character)
                if move:
                    move[0] += n
                    pairs.append((move[1], state))
                else:
                    self.moves[a][character] = [n, state]

    def bits(self, string: str) -> float:
        """The string's code length: minus the binary logarithm of its probability.

        One more visit is shared by all characters and the end, so that nothing
        is impossible; after an unknown character the state stays.
        """
        state, total, spare = 0, 0.0, 1 / (ALPHABET + 1)
        for character in string:
            n, following = self.moves[state].get(character, (0, state))
            total -= math.log2((n + spare) / (self.visits[state] + 1))
            state = following
        return total - math.log2((self.ends[state] + spare) / (self.visits[state] + 1))


def learn_formats(strings: DataFrame, examples: int = 500, longest: int = 200) -> dict[str, Automaton]:
    """An automaton for each kind of ``strings(kind, value)``.

    It is learned from up to ``examples`` different values of up to ``longest``
    characters, those with the smallest hashes.
    """
    formats = {}
    for kind in (*KINDS, ORDINARY):
        values = (strings.where((F.col("kind") == kind) & (F.length("value") <= longest)).select("value").distinct()
                  .orderBy(F.xxhash64("value"), "value").limit(examples).collect())
        values = [r.value for r in values if kind != ORDINARY or not any(f.fits(r.value) for f in formats.values())]
        if values:
            formats[kind] = Automaton(values)
    return formats


def format_gain(string: str, formats: dict[str, Automaton]) -> float:
    """How many bits the best credential format saves.

    It is compared with the format of ordinary strings and with equally likely
    characters, whichever is shorter.
    """
    known = [a.bits(string) for kind, a in formats.items() if kind != ORDINARY]
    plain = (len(string) + 1) * math.log2(ALPHABET + 1)
    ordinary = formats[ORDINARY].bits(string) if ORDINARY in formats else plain
    return min(plain, ordinary) - min(known) if known else -math.inf


def find_secrets(docs: DataFrame, least_gain: float = 20.0) -> DataFrame:
    """(doc_id, n_assign, n_access, n_hex, base, spans) for every row of ``docs``.

    ``base`` lists the exact spans as kind:start:end by start and then kind, with
    offsets in code points and the end exclusive; ``spans`` adds, in the same
    order, strings of kind ``format`` whose ``format_gain`` is ``least_gain``
    bits or more.  Counts are of exact spans.  Null texts are empty, repeated rows come back
    once each, and other columns are ignored.  Without any exact span in
    ``docs`` there is no format to go by, and none are added.
    """
    schema = ("doc_id string, kinds array<int>, starts array<int>, base array<string>, known array<struct<kind:string,value:string>>, "
              "others array<struct<start:int,end:int,value:string>>")

    def scan(batches):
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.doc_id, batch.text):
                exact = exact_spans(text or "")
                rows.append((doc_id, [k for _, k, _, _ in exact], [a for a, _, _, _ in exact], [f"{KINDS[k]}:{a}:{b}" for a, k, b, _ in exact],
                             [{"kind": KINDS[k], "value": v} for _, k, _, v in exact],
                             [{"start": a, "end": b, "value": v} for a, b, v in other_strings(text or "", exact)]))
            yield pd.DataFrame(rows, columns=["doc_id", "kinds", "starts", "base", "known", "others"])

    found = materialize(docs.select(F.col("doc_id").cast("string").alias("doc_id"), "text").mapInPandas(scan, schema)
                        .withColumn("doc_id", F.col("doc_id").cast("long")))
    known = found.select(F.explode("known").alias("s")).select("s.*")
    formats = learn_formats(known.union(found.select(F.explode("others").alias("s")).select(F.lit(ORDINARY), "s.value")))

    @F.pandas_udf("array<boolean>")
    def is_secret(columns: pd.Series) -> pd.Series:
        judged = Memo(lambda value: format_gain(value, formats) >= least_gain)
        return columns.map(lambda values: [judged[v] for v in values])

    marked = found.withColumn("secret", is_secret("others.value"))
    item = lambda start, kind, span: F.struct(start.alias("start"), kind.alias("kind"), span.alias("span"))
    exact = F.transform(F.arrays_zip("starts", "kinds", "base"), lambda x: item(x["starts"], x["kinds"], x["base"]))
    learned = F.transform(F.filter("others", lambda o, i: F.get("secret", i)), lambda o: item(
        o["start"], F.lit(len(KINDS)), F.concat_ws(":", F.lit(LEARNED_KIND), o["start"], o["end"])))
    counted = [F.size(F.array_compact(F.transform("kinds", lambda k: F.when(k == number, k)))).cast("long").alias(f"n_{kind}")
               for number, kind in enumerate(KINDS)]
    spans = F.transform(F.array_sort(F.concat(exact, learned)), lambda x: x["span"])
    return marked.select("doc_id", *counted, F.array_join("base", ",").alias("base"), F.array_join(spans, ",").alias("spans"))
