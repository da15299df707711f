"""Parse any number of delimited files, each with its own dialect and schema, in one Spark job.

Spark's CSV reader takes one dialect and one schema per scan, so it would need a job per layout.
Instead, files are split into record-aligned blocks, each holding its records as an array of field
arrays. File validation and column type inference are then ordinary aggregations.

A field that starts with a double quote is quoted, and may contain delimiters, line breaks and
doubled quotes. Empty lines are skipped, and the first record is the header.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_remove,
    array_size,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    explode,
    get,
    length,
    lit,
    octet_length,
    posexplode,
    regexp_extract_all,
    replace,
    sequence,
    size,
    split,
    struct,
    substring,
    to_json,
    transform,
    when,
)

from quotemill.functions.numbers import parse_integer, parse_number
from quotemill.functions.text import LATIN_1, decode_latin_1
from quotemill.sources.dialects import is_utf_8
from quotemill.sources.landing import BLOCK_BYTES
from quotemill.sources.record_blocks import QUOTED_FIELD_PATTERN, file_blocks
from quotemill.workspace import checkpoint, repartition_for_compute

_FILE_KEYS = ["file_id"]
_FILE_LABELS = ["file_path"]
_MAX_BROADCAST_BYTES = 32 * 2**20


@dataclass(frozen=True)
class DelimitedTables:
    """Parsed delimited files, uniquely identified by ``keys``.

    ``files`` has one row per file: ``encoding``, ``delimiter``, ``column_names``, ``row_count``,
    ``block_count`` and, for invalid files, the error in ``problem``. ``blocks`` holds the data
    ``records`` of all files. Empty fields are empty strings, and short records are not padded.
    """

    keys: list[str]
    files: DataFrame
    blocks: DataFrame

    def good_files(self) -> DataFrame:
        """Return the rows of ``files`` that passed validation."""
        return self.files.filter(col("problem").isNull())

    def blocks_with(self, metadata: DataFrame, blocks_per_part: int = 1) -> DataFrame:
        """Join ``metadata`` derived from ``files`` to the blocks, avoiding skew from large files.

        Consecutive blocks form a part, numbered by ``part_no``, and stay in one partition. If the
        file metadata is small enough to broadcast, a shuffle is only needed for multi-block parts.
        """

        def get_part_no(block_no: Column) -> Column:
            return (block_no / blocks_per_part).cast("int")

        part_keys = [*self.keys, "part_no"]
        blocks = self.blocks.withColumn("part_no", get_part_no(col("block_no")))
        if self._described_bytes > _MAX_BROADCAST_BYTES:
            part_no = explode(sequence(lit(0), get_part_no(col("block_count") - 1)))
            metadata = metadata.withColumn("part_no", part_no).hint("merge")
            return repartition_for_compute(blocks, *part_keys).join(metadata, part_keys)
        joined = blocks.join(broadcast(metadata), self.keys)
        if blocks_per_part == 1:
            return joined
        single_block = col("block_count") == 1
        return joined.filter(single_block).union(
            repartition_for_compute(joined.filter(~single_block), *part_keys)
        )

    @cached_property
    def _described_bytes(self) -> int:
        return self.files.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0

    def column_profile(self) -> DataFrame:
        """Return the name, type, counts, minimum and maximum of every column in the valid files.

        The type (``kind``) is inferred from all values: 'empty', 'integer' (64-bit), 'real' or
        'other'.
        """
        value = col("value")
        column_keys = [*self.keys, "index"]
        stats = (
            self.blocks.select(*self.keys, explode("records").alias("record"))
            .select(*self.keys, posexplode("record").alias("index", "value"))
            .filter(value != "")
            .withColumn("number", parse_number(value))
            .groupBy(*column_keys)
            .agg(
                count("*").alias("filled"),
                infer_value_type(value, col("number")).alias("kind"),
                F.min("number").alias("min_value"),
                F.max("number").alias("max_value"),
            )
        )
        names = posexplode("column_names").alias("index", "column_name")
        is_numeric = col("kind") != "other"
        return (
            self.good_files()
            .select(*self.keys, "row_count", names)
            .join(stats, column_keys, "left")
            .select(
                *self.keys,
                (col("index") + 1).alias("column_no"),
                "column_name",
                coalesce("kind", lit("empty")).alias("kind"),
                "row_count",
                (col("row_count") - coalesce("filled", lit(0))).alias("null_count"),
                when(is_numeric, col("min_value")).alias("min_value"),
                when(is_numeric, col("max_value")).alias("max_value"),
            )
        )


def infer_value_type(value: Column, number: Column) -> Column:
    """Infer a column's type by aggregating its non-null values and their parsed numbers."""
    int_count = count(
        parse_integer(when(number.isNotNull() & ~value.contains("."), value))
    )
    dtype = when(int_count == count(value), "integer")
    return dtype.when(count(number) == count(value), "real").otherwise("other")


def parse_files(
    files: DataFrame,
    encoding: str | None = None,
    delimiter: str | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> DelimitedTables:
    """Parse a DataFrame of files, detecting each one's encoding and delimiter unless specified."""
    blocks = file_blocks(files, encoding, delimiter, block_bytes)
    return parse_blocks(blocks, _FILE_KEYS, _FILE_LABELS)


def validate_files(files: DataFrame) -> DataFrame:
    """Return only the ``files`` result of :func:`parse_files`, without checkpointing records."""
    parsed = _parse_block_records(file_blocks(files), _FILE_KEYS, _FILE_LABELS)
    return _aggregate_file_status(parsed, _FILE_KEYS, _FILE_LABELS)


def parse_blocks(
    blocks: DataFrame, keys: list[str], labels: list[str]
) -> DelimitedTables:
    """Parse blocks into records once and validate each file, retaining its ``labels`` columns."""
    parsed = checkpoint(_parse_block_records(blocks, keys, labels))
    files = checkpoint(_aggregate_file_status(parsed, keys, labels))
    return DelimitedTables(keys, files, parsed.select(*keys, "block_no", "records"))


def _parse_block_records(
    blocks: DataFrame, keys: list[str], labels: list[str]
) -> DataFrame:
    """Return each block's data records, max field count and error, plus the header for block 0."""
    # Repartition to spread large files across the cluster; parsing costs far more than the shuffle.
    blocks = repartition_for_compute(blocks, *keys, "block_no")
    body = col("body")
    records = col("records")
    is_first_block = col("block_no") == 0
    latin_text = when(col("encoding") == LATIN_1, decode_latin_1(body))
    decode_error = when(col("text").isNull(), "The text is not valid UTF-8 throughout")
    return (
        blocks.withColumn("text", latin_text.when(is_utf_8(body), body.cast("string")))
        .withColumn("records", _split_records(col("text"), col("delimiter")))
        .select(
            *keys,
            *labels,
            "block_no",
            "encoding",
            "delimiter",
            coalesce("problem", decode_error).alias("problem"),
            array_max(transform(records, array_size)).alias("width"),
            when(is_first_block, get(records, 0)).alias("column_names"),
            F.slice(records, is_first_block.cast("int") + 1, array_size(records)).alias(
                "records"
            ),
        )
        .withColumn("record_count", array_size(records))
    )


def _aggregate_file_status(
    parsed: DataFrame, keys: list[str], labels: list[str]
) -> DataFrame:
    header = F.max("column_names")
    schema_error = when(header.isNull(), "The file has no header").when(
        F.max("width") > size(header), "A record has more fields than the header"
    )
    return parsed.groupBy(*keys).agg(
        *(
            F.max(name).alias(name)
            for name in (*labels, "encoding", "delimiter", "column_names")
        ),
        F.sum("record_count").alias("row_count"),
        count("*").cast("int").alias("block_count"),
        coalesce(F.max("problem"), schema_error).alias("problem"),
    )


def _split_records(text: Column, delimiter: Column) -> Column:
    """Split text into records and fields. Quoting must already have been validated."""
    escaped_delimiter = concat(lit("\\"), delimiter)

    def build_pattern(template: str) -> Column:
        return replace(lit(template), lit("<SEP>"), escaped_delimiter)

    any_field = rf"(?:{QUOTED_FIELD_PATTERN})?+[^<SEP>\r\n]*+"
    valid_field = rf'(?>{QUOTED_FIELD_PATTERN}|(?!")[^<SEP>]*+)'
    record_pattern = build_pattern(rf"(?=[^\r\n]){any_field}(?:<SEP>{any_field})*+")

    def unquote(field: Column) -> Column:
        inner = substring(field, lit(2), length(field) - 2)
        unescaped = replace(inner, lit('""'), lit('"'))
        return when(field.startswith('"'), unescaped).otherwise(field)

    def split_fields(record: Column) -> Column:
        terminated = concat(record, delimiter)
        matches = regexp_extract_all(
            terminated, build_pattern(rf"({valid_field})<SEP>"), 1
        )
        plain_fields = when(~record.contains('"'), split(record, escaped_delimiter))
        return plain_fields.otherwise(transform(matches, unquote))

    plain_lines = array_remove(split(replace(text, lit("\r"), lit("\n")), "\n"), "")
    lines = when(text.contains('"'), regexp_extract_all(text, record_pattern, 0))
    return transform(lines.otherwise(plain_lines), split_fields)
