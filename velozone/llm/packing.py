"""Packing documents into training sequences of one length: concatenate and cut."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velozone.llm.tokens import token_ids
from velozone.session import ensure_checkpoint_dir


def pack_documents(docs: DataFrame, tokenizer_path: str, length: int = 4096, end_id: int = 2,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pieces of documents in sequences of ``length`` tokens; only the last sequence may be shorter.

    The first pass encodes every document and adds up tokens within its
    partition.  The second adds the totals of earlier partitions, which gives
    each document its place in the stream of all tokens, and cuts the stream
    every ``length`` tokens.  One row for each piece: ``doc_id``; ``start``, the
    document's tokens before it; ``length``; ``ids``, its tokens as 32-bit
    little-endian numbers; ``doc_tokens``; ``sequence_id``; and ``offset`` in
    the sequence.  A null or empty text is one ``end_id``.  Repeated rows are
    packed as often as they occur.  No rows give no pieces.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    encoded = token_ids(docs, tokenizer_path, end_id, id_col, text_col).checkpoint()
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = encoded.groupBy("part").agg(F.sum("n_tokens").alias("total")).select(
        "part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("offset"))
    # one row for each partition of the input, so never large
    placed = encoded.join(F.broadcast(offsets), "part").withColumn("begin", F.col("offset") + F.col("before"))
    size = F.lit(length).cast("long")
    end = F.col("begin") + F.col("n_tokens")

    def piece(sequence):
        a = F.greatest(F.col("begin"), sequence * size)
        b = F.least(end, (sequence + 1) * size)
        start = a - F.col("begin")
        ids = F.substring("ids", (4 * start + 1).cast("int"), (4 * (b - a)).cast("int"))
        return F.struct(start.alias("start"), (b - a).alias("length"), ids.alias("ids"),
                        F.col("n_tokens").alias("doc_tokens"), sequence.alias("sequence_id"),
                        (a - sequence * size).alias("offset"))

    first, last = (F.floor(x / size).cast("long") for x in (F.col("begin"), end - 1))
    return placed.select("doc_id", F.inline(F.transform(F.sequence(first, last), piece)))
