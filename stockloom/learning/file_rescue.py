"""Repair delivered files that failed header validation."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockloom.functions.csv_text import (
    count_cells,
    is_well_formed,
    join_cells,
    split_cells,
    split_records,
    strip_byte_order_mark,
)
from stockloom.layout import (
    CATALOG_HEADERS,
    ONE_SIZE_HEADER,
    STOCK_HEADERS,
    TOTAL_HEADER,
)
from stockloom.learning.column_roles import (
    CATALOG_ROLES,
    STOCK_ROLES,
    fit_role_classifier,
    profile_columns,
    predict_column_roles,
)
from stockloom.operators.deliveries import (
    STATUS_ACCEPTED,
    filter_accepted,
    deduplicate_files,
    filter_rejected,
    to_records,
    with_validation_status,
)
from stockloom.plans.intake import get_rescued_table
from stockloom.sources.inputs import InputTables
from stockloom.sources.scratch import cached, materialize, output_folder

DELIMITERS = (",", ";", "\t", "|")
UNCERTAIN = "uncertain"

_KNOWN_HEADERS = [title.upper() for title in (STOCK_HEADERS | CATALOG_HEADERS).values()]


def infer_sheet_layout(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    min_confidence: float = 0.7,
    seed: int = 1,
) -> DataFrame:
    """Infer the layout of each file that failed header validation and write a repaired copy.

    The result contains each file's delimiter, number of leading banner records, whether it has a
    header row, 1-based column positions and proposed header. If the first record is not a header,
    it is kept as data. Size names cannot be recovered then, so the file remains ``bad_header``.

    ``status`` is the repaired file's standard validation status, or ``uncertain`` if it passes with
    a confidence below ``min_confidence``. Files that are ``ok`` are written to ``rescued_files``.
    """
    deliveries_df = InputTables(spark, data_dir).table("tab_files")
    with cached(with_validation_status(deduplicate_files(deliveries_df))) as files_df:
        candidates_df = materialize(_detect_delimiter_and_banner(files_df)).where(
            "delimiter IS NOT NULL"
        )
        profiles_df = materialize(
            _profile_columns_with_headers(
                to_records(filter_accepted(files_df)), candidates_df
            )
        )
    if filter_accepted(profiles_df).isEmpty():
        predictions_df = filter_rejected(profiles_df).selectExpr(
            "*", "'other' AS role", "0D AS confidence"
        )
    else:
        predictions_df = predict_column_roles(
            fit_role_classifier(filter_accepted(profiles_df), seed),
            filter_rejected(profiles_df),
        )

    with_layout_df = candidates_df.drop("status", "record_count").join(
        _build_file_layouts(predictions_df), "file_id", "left"
    )
    repaired_df = with_layout_df.withColumn("csv_text", _rewrite_csv_text()).drop(
        "kept_columns"
    )
    status_sql = f"if(status = '{STATUS_ACCEPTED}' AND confidence < {min_confidence}, '{UNCERTAIN}', status)"
    validated_df = materialize(
        with_validation_status(repaired_df).withColumn("status", F.expr(status_sql))
    )
    get_rescued_table(output_folder(spark, output_dir)).overwrite(
        filter_accepted(validated_df)
    )
    return validated_df.drop("received_at", "csv_text")


def _detect_delimiter_and_banner(files_df: DataFrame) -> DataFrame:
    """Select the repair candidates and add their detected ``delimiter`` and ``banner_records``.

    Of the delimiters that give valid quoting, the one producing the most cells is chosen.
    ``bad_csv`` files are included because a semicolon-delimited file with quotes initially fails
    validation as malformed CSV.
    """
    scores = [_score_delimiter(delimiter) for delimiter in DELIMITERS]
    best_position = F.array_position(F.array(*scores), F.greatest(*scores)).cast("int")
    # A banner record has at most one non-empty cell.
    is_multi_cell = F.transform(
        "records",
        lambda record: F.size(F.array_remove(_split_by_detected_delimiter(record), ""))
        > 1,
    )
    banner_count = F.greatest(F.array_position(is_multi_cell, True) - 1, F.lit(0)).cast(
        "int"
    )
    return (
        files_df.where(F.col("status").isin("bad_header", "bad_csv"))
        .withColumn("records", _split_file_records())
        .withColumn("delimiter", F.get(F.lit(list(DELIMITERS)), best_position - 1))
        .withColumn("banner_records", banner_count)
        .drop("records")
    )


def _split_file_records() -> Column:
    return split_records(strip_byte_order_mark("csv_text"))


def _score_delimiter(delimiter: str) -> Column:
    all_well_formed = F.forall(
        "records", lambda record: is_well_formed(record, delimiter)
    )
    cell_count = F.aggregate(
        "records", F.lit(0), lambda acc, record: acc + count_cells(record, delimiter)
    )
    return F.when(all_well_formed, cell_count)


def _split_by_detected_delimiter(record: Column) -> Column:
    splits = (
        F.when(F.col("delimiter") == delimiter, split_cells(record, delimiter))
        for delimiter in DELIMITERS
    )
    return F.coalesce(*splits)


def _profile_columns_with_headers(
    accepted_records_df: DataFrame, candidates_df: DataFrame
) -> DataFrame:
    """Profile columns, add each one's header cell as ``given``, and drop adjacent duplicates."""
    candidate_records_df = (
        candidates_df.withColumn(
            "header",
            _split_by_detected_delimiter(
                F.get(_split_file_records(), "banner_records")
            ),
        )
        .select("*", F.posexplode(_split_file_records()).alias("index", "record"))
        .withColumns(
            {
                "row_ord": F.expr("index - banner_records"),
                "cells": _split_by_detected_delimiter(F.col("record")),
            }
        )
        .where("row_ord > 0")
    )
    accepted_df = accepted_records_df.withColumn("status", F.lit(STATUS_ACCEPTED))
    records_df = materialize(
        accepted_df.unionByName(candidate_records_df.select(*accepted_df.columns))
    )
    headers_df = records_df.where("row_ord = 1").select("file_id", "status", "header")
    return (
        profile_columns(records_df.select("file_id", "tab_name", "cells"))
        .join(headers_df, "file_id")
        .selectExpr("*", "get(header, column_no - 1) AS given")
        .where("NOT (repeats_previous AND given <=> get(header, column_no - 2))")
    )


def _detect_header_row(columns_df: DataFrame) -> DataFrame:
    """Add ``has_header``, and set ``given`` to null for files whose first record is data.

    The first record is a header if it contains a known header name, words in both the one-size and
    total columns, or a word without digits in a SKU column whose values all contain digits.
    """
    source_header = F.trim("given")
    role = F.col("role")
    is_word = source_header.rlike(r"\A\p{L}[\p{L}\d]")
    header_score = (
        F.when(F.upper(source_header).isin(_KNOWN_HEADERS), 2)
        .when(
            (role == "sku")
            & (F.col("has_digit") == 1)
            & is_word
            & ~source_header.rlike(r"\d"),
            2,
        )
        .when(role.isin("one_size", "total") & is_word, 1)
        .otherwise(0)
    )
    flagged_df = columns_df.withColumn(
        "has_header", F.sum(header_score).over(Window.partitionBy("file_id")) >= 2
    )
    return flagged_df.withColumn("given", F.when(F.col("has_header"), F.col("given")))


def _build_file_layouts(columns_df: DataFrame) -> DataFrame:
    """Return one row per file with its column positions, ``kept_columns`` and ``new_header``."""
    named_df = _with_proposed_header(_detect_header_row(columns_df)).where(
        "proposed IS NOT NULL"
    )
    sort_key_sql = "decode(role, 'style', 0, 'one_size', 1, 'total', 3, 2)"
    layouts_df = named_df.groupBy("file_id").agg(
        F.expr("any(has_header) AS has_header"),
        *(
            F.expr(f"min(column_no) FILTER (WHERE role = '{role}') AS {role}_column")
            for role in (*STOCK_ROLES, "sku")
        ),
        F.expr(
            "sort_array(collect_list(column_no) FILTER (WHERE role = 'size')) AS size_columns"
        ),
        F.expr("round(avg(confidence), 4) AS confidence"),
        F.expr(
            f"sort_array(collect_list(struct({sort_key_sql}, column_no, proposed))) AS kept"
        ),
    )
    return layouts_df.selectExpr(
        "* EXCEPT (kept)",
        "kept.proposed AS new_header",
        "kept.column_no AS kept_columns",
    )


def _with_proposed_header(columns_df: DataFrame) -> DataFrame:
    """Add the ``proposed`` header for each column, or null if the column should be dropped.

    Three roles per tab map to a canonical header. If at least two of them already have it, the
    other columns keep their names. Otherwise the header is treated as shifted or unrecognized:
    options are numbered from left to right, and size columns take the names between the one-size
    and total headers, provided there is exactly one name per size column.
    """
    role_partition = "PARTITION BY file_id, role"
    sizes_end = f"int(array_position(header, '{TOTAL_HEADER}'))"
    sizes_start = (
        f"size(header) + 2 - int(array_position(reverse(header), '{ONE_SIZE_HEADER}'))"
    )
    role_headers = STOCK_ROLES | CATALOG_ROLES
    decode_args = ", ".join(
        f"'{role}', '{header}'" for role, header in role_headers.items()
    )
    ranked_df = columns_df.selectExpr(
        "*",
        f"decode(role, {decode_args}) AS earned",
        f"row_number() OVER ({role_partition} ORDER BY column_no) AS nth",
        f"count(*) OVER ({role_partition}) AS alike",
        f"slice(header, {sizes_start}, greatest({sizes_end} - ({sizes_start}), 0)) AS sizes",
    )
    proposed_sql = f"""
        CASE
            WHEN earned IS NOT NULL THEN earned
            WHEN count_if(earned = given) OVER (PARTITION BY file_id) > 1 AND given != '' THEN given
            WHEN role = 'size' THEN if(size(sizes) = alike, sizes[nth - 1], coalesce(given, ''))
            WHEN role = 'option_name' THEN concat('Option', nth, ' Name')
            WHEN role = 'option_value' THEN concat('Option', nth, ' Value')
        END AS proposed
    """
    return ranked_df.selectExpr("*", proposed_sql)


def _rewrite_csv_text() -> Column:
    """Rebuild a file's CSV text with ``new_header`` and the ``kept_columns`` in matching order."""

    def build_record(cells: Column) -> Column:
        return join_cells(
            F.transform("kept_columns", lambda column_no: F.get(cells, column_no - 1))
        )

    skip_count = F.col("banner_records") + F.col("has_header").cast("int")
    data_rows = F.transform(
        F.filter(_split_file_records(), lambda _, index: index >= skip_count),
        _split_by_detected_delimiter,
    )
    return F.concat_ws(
        "\n", join_cells("new_header"), F.transform(data_rows, build_record)
    )
