"""Token counts for every context limit from one exact histogram of encoded lengths."""

from __future__ import annotations

import base64
import re
from collections.abc import Callable

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chargeflow.llm.batches import add_columns

#: How the byte-level vocabulary splits texts into words.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space that is encoded by itself, as the pattern's search for its end would exhaust the stack.
LONG_BLANK = re.compile(r"\s{10000,}")


def counter(ranks: bytes) -> Callable[[str], int]:
    """Counts the tokens of a text by the content of a rank file."""
    ids = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    words = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ids, special_tokens={})
    one_word = tiktoken.Encoding("blanks", pat_str=r"(?s:.+)", mergeable_ranks=ids, special_tokens={})

    def count(text: str) -> int:
        total = at = 0
        for blank in LONG_BLANK.finditer(text):
            end = blank.end() - (blank.end() < len(text))  # the last sign belongs to the next word
            total += len(words.encode_ordinary(text[at:blank.start()])) + len(one_word.encode_ordinary(text[blank.start():end]))
            at = end
        return total + len(words.encode_ordinary(text[at:] if at else text))

    return count


def encoded_lengths(docs: DataFrame, ranks: str, text: str = "text", drop: tuple[str, ...] = ()) -> DataFrame:
    """``docs`` with ``n_tokens``, the number of tokens of each whole text; null and empty texts have 0.

    ``ranks`` is the path of a ``tiktoken`` rank file, read by the caller's process.
    """
    with open(ranks, "rb") as f:
        content = f.read()
    shared = docs.sparkSession.sparkContext.broadcast(content)  # the size of the vocabulary file

    def start():
        count = counter(shared.value)
        return lambda batch: [pa.array([count(t or "") for t in batch.column(text).to_pylist()], pa.int64())]

    return add_columns(docs, "n_tokens long", start, text, drop)


def length_histogram(lengths: DataFrame, n_tokens: str = "n_tokens") -> DataFrame:
    """For every length that occurs, taken as a context limit: what fits and what is cut.

    n_docs: texts of just this length; docs_within and tokens_within: texts no longer and their tokens;
    docs_over: longer ones; truncated_tokens: tokens left if each text is cut at the limit; quantile: share of
    texts no longer, so that the p-quantile is the first limit with quantile >= p. For a limit between
    two rows, truncated_tokens grows by docs_over of the lower row for each token. Rows without a length
    are left out. The sums run over one row for each distinct length, not over texts.
    """
    counts = (lengths.where(F.col(n_tokens).isNotNull()).groupBy(F.col(n_tokens).cast("long").alias("context_limit"))
              .agg(F.count(F.lit(1)).alias("n_docs")))
    up = Window.orderBy("context_limit").rowsBetween(Window.unboundedPreceding, 0)
    everything = Window.partitionBy().orderBy("context_limit").rowsBetween(1, Window.unboundedFollowing)
    docs_over = F.coalesce(F.sum("n_docs").over(everything), F.lit(0))
    docs_within = F.sum("n_docs").over(up)
    tokens_within = F.sum(F.col("n_docs") * F.col("context_limit")).over(up)
    return counts.select(
        "context_limit", "n_docs", docs_within.alias("docs_within"), docs_over.alias("docs_over"),
        tokens_within.alias("tokens_within"),
        (tokens_within + docs_over * F.col("context_limit")).alias("truncated_tokens"),
        (docs_within / (docs_within + docs_over)).alias("quantile"))
