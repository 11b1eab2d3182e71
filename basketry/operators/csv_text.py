"""Typed raw rows from landed CSV text, one text line per row.

Each file's first line is its header.  Header names are matched after
dropping a byte-order mark, trimming, lower-casing and removing spaces and
underscores, so 'CustomerID', 'customer_id' and 'CUSTOMER_ID' all name the
customer id; other names are ignored.  A file that lacks one of the eight
raw columns, or names one twice, is rejected whole.

Data lines lose a trailing carriage return; blank lines are skipped.
Fields split at commas outside double quotes; outer quotes are removed and a
doubled quote inside them is one quote.  A line is rejected when its field
count differs from its header's or a non-empty number field does not parse
(ids and quantity whole, prices and rating decimal).  Empty fields are NULL;
date and review text is kept exactly.

Everything runs as column expressions; the per-file header table (one row
per file) is joined to the lines by file path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Normalised header name of each raw column.
HEADER_NAMES = {
    "customer_id": "customerid",
    "product_id": "productid",
    "purchase_date": "purchasedate",
    "quantity": "quantity",
    "product_price": "productprice",
    "total_price": "totalprice",
    "rating": "rating",
    "review": "review",
}
WHOLE_COLUMNS = ("customer_id", "product_id", "quantity")
DECIMAL_COLUMNS = ("product_price", "total_price", "rating")

# Stands for a separating comma while a line is split; no character has this code.
_SEPARATOR = "\uffff"
_WHOLE = r"^[+-]?[0-9]+$"
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
_RUN_DATE = r"run_date=([0-9]{4}-[0-9]{2}-[0-9]{2})"


def strip_line_end(line: Column) -> Column:
    return F.regexp_replace(line, "\r$", "")


def split_fields(line: Column) -> Column:
    """CSV fields of one line (quotes still on).

    Quotes cut the line into pieces that lie outside and inside quotes in turn,
    so the commas of every other piece separate fields.
    """
    pieces = F.transform(
        F.split(line, '"', -1),
        lambda piece, i: F.when(i % 2 == 0, F.replace(piece, F.lit(","), F.lit(_SEPARATOR))).otherwise(piece),
    )
    return F.split(F.array_join(pieces, '"'), _SEPARATOR, -1)


def unquote(field: Column) -> Column:
    """Remove outer quotes and undouble inner ones; other text unchanged."""
    quoted = field.rlike(r'(?s)^".*"$') & (F.length(field) >= 2)
    inner = F.regexp_replace(F.substring(field, 2, F.length(field) - 2), '""', '"')
    return F.when(quoted, inner).otherwise(field)


def _normalise_name(name: Column) -> Column:
    return F.regexp_replace(F.lower(F.trim(unquote(F.trim(name)))), "[ _]", "")


def file_headers(lines: DataFrame) -> DataFrame:
    """One row per file: field count, the 1-based position of each raw
    column (NULL when absent) and a rejection reason (NULL for a usable
    header).

    Header fields are exploded with their positions, normalised, and folded
    back per file in one aggregate, so every step is a plain codegen'd
    expression.
    """
    header = F.regexp_replace(strip_line_end(F.col("line")), "^\\ufeff", "")
    fields = lines.where(F.col("line_no") == 1).select(
        "file_path", F.posexplode(split_fields(header)).alias("_pos", "_raw")
    )
    named = fields.select("file_path", (F.col("_pos") + 1).alias("_pos"), _normalise_name(F.col("_raw")).alias("_name"))
    per_file = named.groupBy("file_path").agg(
        F.count(F.lit(1)).cast("int").alias("n_fields"),
        *[F.min(F.when(F.col("_name") == n, F.col("_pos"))).cast("int").alias(f"pos_{c}") for c, n in HEADER_NAMES.items()],
        *[F.count_if(F.col("_name") == n).alias(f"_hits_{c}") for c, n in HEADER_NAMES.items()],
    )
    problems = [
        F.when(F.col(f"_hits_{c}") == 0, F.lit(f"missing {c}")).when(F.col(f"_hits_{c}") > 1, F.lit(f"repeated {c}"))
        for c in HEADER_NAMES
    ]
    problem = F.concat_ws("; ", *problems)
    return per_file.select(
        "file_path",
        "n_fields",
        *[f"pos_{c}" for c in HEADER_NAMES],
        F.when(problem == "", F.lit(None).cast("string")).otherwise(problem).alias("header_problem"),
    )


def header_columns(lines: DataFrame) -> DataFrame:
    """One row per field of each file's header: which load column it names.

    Columns: file_path, position (from 1), header_text, column_name (NULL for a name
    the load does not know) and file_usable, which says whether the header names
    every raw column exactly once.  A header is one line, so the verdict comes
    from the line itself and nothing is shuffled.
    """
    header = F.regexp_replace(strip_line_end(F.col("line")), "^\\ufeff", "")
    known = F.create_map(*[F.lit(x) for c, name in HEADER_NAMES.items() for x in (name, c)])
    names = F.transform("texts", lambda text: F.element_at(known, F.regexp_replace(F.lower(F.trim(text)), "[ _]", "")))
    found = F.array_sort(F.filter("names", lambda name: name.isNotNull()))
    every = F.array(*[F.lit(c) for c in sorted(HEADER_NAMES)])
    return (
        lines.where(F.col("line_no") == 1)
        .select("file_path", F.transform(split_fields(header), unquote).alias("texts"))
        .select("file_path", "texts", names.alias("names"))
        .select("file_path", (found == every).alias("file_usable"), F.posexplode(F.arrays_zip("texts", "names")).alias("at", "field"))
        .select(
            "file_path",
            (F.col("at") + 1).alias("position"),
            F.col("field.texts").alias("header_text"),
            F.col("field.names").alias("column_name"),
            "file_usable",
        )
    )


def _field_at(position: Column) -> Column:
    """The field at a 1-based header position; NULL when the line is too
    short or the header lacks the column."""
    return F.when(position > 0, F.try_element_at(F.col("_fields"), position))


def tag_landed_csv(lines: DataFrame) -> DataFrame:
    """Every data line of ``csv_lines`` (blank lines skipped) with its typed
    values and ``reason`` (NULL for an accepted line).

    Each step is its own projection (fields split once, each value pulled
    once, then checked), which keeps the generated code small.
    """
    headers = file_headers(lines)
    data = (
        lines.where(F.col("line_no") > 1)
        .select("file_path", "line_no", "line", strip_line_end(F.col("line")).alias("_text"))
        .where(~F.col("_text").rlike(r"^\s*$"))
        .select("file_path", "line_no", "line", split_fields(F.col("_text")).alias("_fields"))
    )
    joined = data.join(headers, "file_path", "left")
    values = joined.select(
        "file_path",
        "line_no",
        "line",
        "n_fields",
        "header_problem",
        F.size("_fields").alias("_count"),
        *[
            F.nullif(unquote(_field_at(F.col(f"pos_{c}"))), F.lit("")).alias(f"_v_{c}")
            for c in HEADER_NAMES
        ],
    )
    checks = []
    typed = []
    for c in WHOLE_COLUMNS:
        t = F.trim(F.col(f"_v_{c}"))
        typed.append(F.when(t.rlike(_WHOLE), t.try_cast("bigint")).alias(f"_t_{c}"))
    for c in DECIMAL_COLUMNS:
        t = F.trim(F.col(f"_v_{c}"))
        typed.append(F.when(t.rlike(_DECIMAL), t.try_cast("decimal(38,2)")).alias(f"_t_{c}"))
    parsed = values.select("*", *typed)
    for c in (*WHOLE_COLUMNS, *DECIMAL_COLUMNS):
        checks.append(F.col(f"_v_{c}").isNotNull() & F.col(f"_t_{c}").isNull())
    any_bad = checks[0]
    for b in checks[1:]:
        any_bad = any_bad | b
    reason = (
        F.when(F.col("n_fields").isNull(), F.lit("no header"))
        .when(F.col("header_problem").isNotNull(), F.concat(F.lit("bad header: "), F.col("header_problem")))
        .when(F.col("_count") != F.col("n_fields"), F.lit("field count"))
        .when(any_bad, F.lit("bad number"))
    )
    return parsed.withColumn("reason", reason).select(
        "file_path",
        "line_no",
        "line",
        "reason",
        F.col("_t_customer_id").alias("customer_id"),
        F.col("_t_product_id").alias("product_id"),
        F.col("_v_purchase_date").alias("purchase_date"),
        F.col("_t_quantity").alias("quantity"),
        F.col("_t_product_price").alias("product_price"),
        F.col("_t_total_price").alias("total_price"),
        F.col("_t_rating").alias("rating"),
        F.col("_v_review").alias("review"),
    )


def bad_header_lines(lines: DataFrame) -> DataFrame:
    """Header lines of rejected files, with the reason."""
    headers = file_headers(lines)
    return (
        lines.where(F.col("line_no") == 1)
        .join(headers.where(F.col("header_problem").isNotNull()), "file_path")
        .select("file_path", "line_no", "line", F.concat(F.lit("bad header: "), F.col("header_problem")).alias("reason"))
    )


def split_tagged(tagged: DataFrame, lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, quarantined) from the output of ``tag_landed_csv``."""
    accepted = tagged.where(F.col("reason").isNull()).select(
        "file_path", "line_no", "customer_id", "product_id", "purchase_date", "quantity",
        "product_price", "total_price", "rating", "review",
    )
    bad_lines = tagged.where(F.col("reason").isNotNull()).select("file_path", "line_no", "line", "reason")
    return accepted, bad_lines.unionByName(bad_header_lines(lines))


def parse_landed_csv(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse ``csv_lines`` (file_path, line_no, line) into (accepted,
    quarantined).

    accepted: file_path, line_no and the eight typed raw columns.
    quarantined: file_path, line_no, line and reason.
    """
    return split_tagged(tag_landed_csv(lines), lines)


def run_date_of_path(path: Column) -> Column:
    """The landing day named in an object key (``.../run_date=YYYY-MM-DD/...``)."""
    return F.try_to_date(F.regexp_extract(path, _RUN_DATE, 1), "yyyy-MM-dd")
