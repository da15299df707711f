"""Write parsed delimited files as Parquet tables, each with its own schema.

A Spark write supports only one schema, so tasks write the part files with Arrow. Each part file has
a deterministic name and is committed by a rename, so task retries do not duplicate rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import partial
from itertools import batched, chain, groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    md5,
    regexp_replace,
    substring_index,
    when,
)

from quotemill import filesystem
from quotemill.functions.aggregates import collect_ordered_list
from quotemill.sinks.files import initialize_output
from quotemill.sources.delimited import DelimitedTables
from quotemill.sources.landing import task_filesystem
from quotemill.workspace import checkpoint

_BLOCKS_PER_ROW_GROUP = 256
_BLOCKS_PER_PART = 1024
_NUMBER_TYPES = {"integer": pa.int64(), "real": pa.float64()}


def build_folder_name(identifier: Column, path: Column) -> Column:
    """Build a unique folder name from the ID (hashed unless an integer) and sanitized file stem."""
    id_str = identifier.cast("string")
    prefix = when(id_str.rlike(r"\A-?[0-9]{1,19}\z"), id_str).otherwise(md5(id_str))
    stem = regexp_replace(substring_index(path, "/", -1), r"\.[^.]*\z", "")
    return concat_ws(
        "-", prefix, regexp_replace(stem, "[^A-Za-z0-9_-]", "_").substr(1, 64)
    )


def write_typed_tables(
    tables: DelimitedTables, column_profile: DataFrame, folder: Column, path: str
) -> DataFrame:
    """Write each valid file under ``path``, in the ``folder`` computed from its row of ``files``.

    ``column_profile`` supplies the column types. Like any other output, ``path`` is overwritten in
    full. After all tables are written, their index is saved there as JSON Lines and returned.
    """
    column_types = column_profile.groupBy(*tables.keys).agg(
        collect_ordered_list(col("kind"), "column_no").alias("column_kinds")
    )
    index = checkpoint(
        tables.good_files()
        .join(column_types, tables.keys)
        .withColumn("folder", folder)
        .drop("problem")
    )
    initialize_output(index.sparkSession, path)
    write_fn = partial(_write_parts, filesystem.qualify_path(index.sparkSession, path))
    blocks = (
        tables.blocks_with(index, _BLOCKS_PER_PART)
        .sortWithinPartitions(*tables.keys, "part_no", "block_no")
        .select("folder", "part_no", "column_names", "column_kinds", "records")
    )
    blocks.mapInArrow(write_fn, "folder string").write.format("noop").mode(
        "append"
    ).save()
    index.write.mode("append").json(path)
    return index


def _write_parts(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, base = task_filesystem(root)
    for (folder, part_no), blocks in groupby(
        _iter_typed_blocks(batches), key=itemgetter(0)
    ):
        tables = (table for _, table in blocks)
        first = next(tables)
        temp_path = f"{base}/{folder}/.{uuid.uuid4().hex}.draft"
        fs.create_dir(f"{base}/{folder}")
        with pq.ParquetWriter(
            temp_path, first.schema, fs, compression="snappy"
        ) as writer:
            for row_group in batched(chain([first], tables), _BLOCKS_PER_ROW_GROUP):
                writer.write_table(pa.concat_tables(row_group))
        fs.move(temp_path, f"{base}/{folder}/part-{part_no:05d}.snappy.parquet")
    return iter(())


def _iter_typed_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[str, int], pa.Table]]:
    """Yield each block as a typed Arrow table, keyed by ``(folder, part_no)``."""
    for batch in batches:
        for block, records in zip(
            batch.drop_columns("records").to_pylist(), batch["records"]
        ):
            column_types = enumerate(block["column_kinds"])
            arrays = [
                _cast_column(records.values, index, dtype)
                for index, dtype in column_types
            ]
            table = pa.table(
                arrays, names=_make_unique_column_names(block["column_names"])
            )
            yield (block["folder"], block["part_no"]), table


def _cast_column(records: pa.ListArray, index: int, dtype: str) -> pa.Array:
    text = pc.list_slice(records, index, index + 1, return_fixed_size_list=True).values
    text = pc.if_else(pc.equal(text, ""), pa.scalar(None, text.type), text)
    if dtype not in _NUMBER_TYPES:
        return text
    return pc.utf8_trim(text, " +").cast(_NUMBER_TYPES[dtype])


def _make_unique_column_names(names: list[str]) -> list[str]:
    """Rename empty or duplicate (case-insensitive) column names, which readers reject."""
    unique_names: dict[str, str] = {}
    for position, name in enumerate(names, 1):
        while not name or name.lower() in unique_names:
            name = f"{name or 'column'}_{position}"
        unique_names[name.lower()] = name
    return list(unique_names.values())
