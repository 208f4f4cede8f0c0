"""Quality rules in a short-circuit cascade.

Every rule can reject a document, so their order changes the cost but not the verdict.
Each rule's time and share of rejections are measured on a sample; the rules then run in order of
rejections per second, and a document skips all rules after the first that rejects it.
"""

from __future__ import annotations

import re
import time
from collections.abc import Callable, Iterator, Sequence
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkprep.llm.encoding import small_batches

SAMPLE_ROWS = 2_000
WINDOW_WORDS = 5
SYMBOLS = "#*$%&|<>"
WHITE_SPACE = " \t\n\v\f\r"


class Document:
    """A text and its measures, each computed when first asked for.

    Words are runs of characters other than ASCII white space.
    """

    def __init__(self, text: str | None):
        self.text = text or ""

    @cached_property
    def words(self) -> list[bytes]:
        return self.text.encode().split()  # bytes split at ASCII white space only

    @cached_property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        return len(self.text) - sum(map(self.text.count, WHITE_SPACE))

    @cached_property
    def n_symbols(self) -> int:
        return sum(map(self.text.count, SYMBOLS))

    @cached_property
    def lines(self) -> list[str]:
        return [line for line in self.text.split("\n") if line.strip(WHITE_SPACE)]

    @cached_property
    def n_dup_lines(self) -> int:
        """Lines with a word that equal an earlier line."""
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_stutters(self) -> int:
        """Words equal to the one before."""
        return sum(map(bytes.__eq__, self.words, self.words[1:]))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words within a run of five words that occurs twice or more, its first place included."""
        n = self.n_words - WINDOW_WORDS + 1
        if n < 2:
            return 0
        first: dict[bytes, int] = {}
        codes = np.fromiter((first.setdefault(w, len(first)) for w in self.words), np.int64, self.n_words)
        runs, fits = codes[:n], len(first) ** WINDOW_WORDS < 1 << 63
        for k in range(1, WINDOW_WORDS):
            runs = runs * len(first) + codes[k : k + n]
            if not fits:
                runs = np.unique(runs, return_inverse=True)[1]
        in_order = np.sort(runs)
        repeated = in_order[1:][in_order[1:] == in_order[:-1]]
        if not len(repeated):
            return 0
        found, covered = np.isin(runs, repeated), np.zeros(self.n_words, bool)
        for k in range(WINDOW_WORDS):
            covered[k : k + n] |= found
        return int(covered.sum())


class Rule(NamedTuple):
    name: str
    rejects: Callable[[Document], bool]


BASE_RULES = (
    Rule("few words", lambda d: d.n_words < 10),
    Rule("repeated phrases", lambda d: 100 * d.n_repeat_words > 20 * d.n_words),
)
RULES = (
    *BASE_RULES,
    Rule("symbols", lambda d: 10 * d.n_symbols > d.n_words),
    Rule("stutters", lambda d: 5 * d.n_stutters > d.n_words),
    Rule("repeated lines", lambda d: 2 * d.n_dup_lines > len(d.lines)),
    Rule("word length", lambda d: not 2 * d.n_words <= d.word_chars <= 15 * d.n_words),
    Rule("capitals", lambda d: 2 * sum(map(str.isupper, d.text)) > d.word_chars),
    Rule("few letters", lambda d: 3 * len(re.findall(r"[^\W\d_]", d.text)) < d.word_chars),
)


def order_rules(
    docs: DataFrame, rules: Sequence[Rule] = RULES, *, sample_rows: int = SAMPLE_ROWS, text_col: str = "text"
) -> list[Rule]:
    """``rules`` by rejections per second on a random sample of about ``sample_rows`` documents."""
    share = min(1.0, sample_rows / max(1, docs.count()))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spent, rejected = np.zeros(len(rules)), np.zeros(len(rules), np.int64)
        for batch in small_batches(batches):
            for text in batch.column("text").to_pylist():
                for k, rule in enumerate(rules):
                    began = time.perf_counter()
                    rejected[k] += rule.rejects(Document(text))
                    spent[k] += time.perf_counter() - began
        yield pa.record_batch({"rule": pa.array(range(len(rules)), pa.int32()), "s": pa.array(spent), "n": pa.array(rejected)})

    texts = docs.select(F.coalesce(F.col(text_col), F.lit("")).alias("text")).sample(share, seed=1)
    measured = texts.mapInArrow(measure, "rule int, s double, n long").groupBy("rule").agg(F.sum("s").alias("s"), F.sum("n").alias("n"))
    gain = {r["rule"]: r["n"] / max(r["s"], 1e-9) for r in measured.collect()}  # one row per rule
    return [rules[k] for k in sorted(range(len(rules)), key=lambda k: -gain.get(k, 0.0))]


def judge_documents(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    *,
    measures: Sequence[str] = (),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Every document's verdict: ``doc_id``, ``kept``, ``failed_rule`` and the asked-for measures.

    ``rules`` apply in the given order, usually that of ``order_rules``; ``failed_rule`` is the
    first that rejects.  ``measures`` names integer measures of ``Document`` to return for all
    documents.  A null text has no words.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            failed, values = [], []
            for text in batch.column("text").to_pylist():
                document = Document(text)
                failed.append(next((rule.name for rule in rules if rule.rejects(document)), None))
                values.append([getattr(document, m) for m in measures])
            columns = {m: pa.array([v[k] for v in values], pa.int64()) for k, m in enumerate(measures)}
            kept = pa.array([f is None for f in failed], pa.bool_())
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "kept": kept, "failed_rule": pa.array(failed, pa.string()), **columns})

    more = "".join(f", {m} long" for m in measures)
    return rows.mapInArrow(judge, f"doc_id {id_type}, kept boolean, failed_rule string{more}")


def keep_good_documents(docs: DataFrame, rules: Sequence[Rule] = RULES, *, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that no rule rejects, with all their columns."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, text_col):
            documents = map(Document, batch.column(text_col).to_pylist())
            yield batch.filter(pa.array([not any(r.rejects(d) for r in rules) for d in documents], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
