"""Running per-chunk numpy code over a DataFrame's text column, and the small table helpers around it."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from logtide.llm.text import Chunk, text_chunks
from logtide.session import checkpoint_root

Computed = Mapping[str, object]


def with_text_columns(docs: DataFrame, text: str, ddl: str, compute: Callable[[Chunk], Computed] | None = None, *,
                      compute_all: Callable[[Iterator[Chunk]], Iterator[Computed]] | None = None) -> DataFrame:
    """Add the columns of ``ddl``, computed from the text column, to every row.

    ``compute`` gets a chunk of texts and returns one list or array per new column; ``compute_all`` instead
    gets all chunks of an Arrow batch and yields such results for them in order. A column of the input with
    the same name, in any letter case, is replaced; all others pass through unchanged.
    """
    added = StructType.fromDDL(ddl)
    new = {name.lower() for name in added.names}
    rest = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c.lower() not in new or c == text])
    passed = [c for c in rest.columns if c.lower() not in new]
    types = [to_arrow_type(f.dataType) for f in added]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunks = text_chunks(batch.column(text))
            parts = list(compute_all(chunks) if compute_all else map(compute, chunks))
            columns = [pa.concat_arrays([pa.array(part[name], kind) for part in parts] or [pa.array([], kind)])
                       for name, kind in zip(added.names, types, strict=True)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in passed), *columns], [*passed, *added.names])

    return rest.mapInArrow(run, StructType([f for f in rest.schema if f.name in passed] + list(added)))


def slices(batches: Iterator[pa.RecordBatch], rows: int = 2048) -> Iterator[pa.RecordBatch]:
    """The batches in parts of at most ``rows`` rows, for work whose memory grows with a batch."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def crc_fold(key: str | Column, folds: int) -> Column:
    """Stable fold of a row from the CRC-32 of its key as text; null for a null key."""
    return F.crc32((F.col(key) if isinstance(key, str) else key).cast("string").cast("binary")) % folds


def written(frame: DataFrame, job: str) -> DataFrame:
    """Write a frame under the session's shared checkpoint folder and read it back: this cuts its lineage,
    so that a lost executor costs no earlier step."""
    path = f"{checkpoint_root(frame.sparkSession)}/logtide/{job}-{uuid.uuid4().hex}"
    frame.write.parquet(path, compression="zstd")
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One of the corpus tables: documents, labels, benchmark or pages."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
