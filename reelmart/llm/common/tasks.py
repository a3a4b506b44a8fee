"""Run numpy code on Arrow batches inside Spark tasks."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from uuid import uuid4
from weakref import WeakSet

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import reelmart
from reelmart.llm.common.arrays import slice_by_size
from reelmart.sources.files import Folder
from reelmart.sources.scratch import scratch_root

# Texts are processed in slices of about this size, which bounds a worker's temporary arrays.
SLICE_BYTES = 2 << 20

# The columns of a batch in schema order, each of any type that Arrow can convert.
Columns = Sequence

_ship_lock = threading.Lock()
_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def text_to_bytes(column: str = "text") -> Column:
    """Convert a text column to valid UTF-8 bytes, treating null as an empty string."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit(""))).cast("binary")


def select_document_bytes(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    return docs.select(
        col("doc_id").cast("long"), text_to_bytes().alias("text"), *extra_columns
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries so each holds about `SLICE_BYTES` of the binary `column`."""
    for batch in batches:
        for row_slice in slice_by_size(
            pc.binary_length(batch[column]).to_numpy(), SLICE_BYTES
        ):
            yield batch[row_slice]


def ddl_to_arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def create_local_dataframe(
    spark: SparkSession, columns: Columns, schema: str
) -> DataFrame:
    return spark.createDataFrame(pa.table(list(columns), ddl_to_arrow_schema(schema)))


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run `mapInArrow` with a function that yields plain columns instead of record batches."""
    ship_library(df.sparkSession)
    arrow_schema = ddl_to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch(list(columns), schema=arrow_schema)
            for columns in func(batches)
        )

    return df.mapInArrow(process_partition, schema)


def apply_text_udf(
    spark: SparkSession, func: Callable[[pa.Array], Columns], schema: str
) -> Column:
    """Apply `func` to the bytes of `text`, returning a struct. No other column leaves the JVM."""
    ship_library(spark)
    arrow_schema = ddl_to_arrow_schema(schema)

    def process_texts(texts: pa.Array) -> pa.Array:
        batches = split_batches([pa.record_batch([texts], ["text"])])
        results = (
            pa.record_batch(list(func(batch["text"])), schema=arrow_schema)
            for batch in batches
        )
        return pa.concat_arrays([result.to_struct_array() for result in results])

    return arrow_udf(process_texts, schema)(text_to_bytes())


def ship_library(spark: SparkSession) -> None:
    """Distribute this library so Python workers can import it even if only the driver has it."""
    package_dir = Path(reelmart.__file__).parent
    with _ship_lock:
        # If the library runs from an archive, it was already distributed with --py-files.
        if spark.sparkContext in _shipped_contexts or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for source in package_dir.rglob("*.py"):
                archive.writestr(
                    str(source.relative_to(package_dir.parent)), source.read_bytes()
                )
        folder = Folder(spark, scratch_root(spark))
        archive_name = f"reelmart-{uuid4().hex}.zip"
        folder.create_bytes(archive_name, buffer.getvalue())
        spark.sparkContext.addPyFile(folder.locate(archive_name))
        _shipped_contexts.add(spark.sparkContext)
