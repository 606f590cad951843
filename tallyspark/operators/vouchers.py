"""Tax voucher letters and voucher codes for sales rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.staged import add_integer_texts
from tallyspark.functions.text import as_text
from tallyspark.functions.vouchers import padded_text, readable_integer, type_code_text
from tallyspark.operators.joins import broadcast_if_small


def add_voucher_letter(df: DataFrame, voucher_types: DataFrame, type_col: str,
                       out: str = "letter", code_col: str = "type_code",
                       letter_col: str = "letter") -> DataFrame:
    """Add ``out``: the letter of the type code at the start of ``type_col``; '' if none.

    The leading digits must be followed by optional spaces and then '-' or the end
    of the text; they are padded to three digits and looked up in
    ``voucher_types``.  A whole double type such as 81.0 reads as '81'.  The code
    list is broadcast when small (it is a fixed list of at most 1000 codes).
    """
    text = as_text(F.col(type_col), df.schema[type_col].dataType)
    code = "__voucher_type_code"
    lookup = voucher_types.select(
        F.col(code_col).alias(code), F.col(letter_col).alias("__voucher_letter")
    ).dropDuplicates([code])
    joined = df.withColumn(code, type_code_text(text)).join(
        broadcast_if_small(lookup), code, "left"
    )
    return joined.withColumn(out, F.coalesce(F.col("__voucher_letter"), F.lit(""))).drop(
        code, "__voucher_letter"
    )


def add_voucher_code(df: DataFrame, voucher_types: DataFrame, type_col: str, pos_col: str,
                     number_col: str, out: str = "voucher_code",
                     letter_out: str | None = None) -> DataFrame:
    """Add ``out``: 4-digit point of sale + 8-digit number + type letter.

    Point of sale and number are read with ',' as a decimal mark, truncated toward
    zero and zero-padded (a longer number is never cut); unreadable or null parts
    become zeros.  The letter is '' when the type is not found.
    """
    letter = letter_out or "__voucher_letter_out"
    df = add_voucher_letter(df, voucher_types, type_col, letter)
    pos, number = "__voucher_pos", "__voucher_number"
    df = add_integer_texts(df, [(pos, F.col(pos_col)), (number, F.col(number_col))])
    df = df.withColumn(
        out, F.concat(padded_text(F.col(pos), 4), padded_text(F.col(number), 8), F.col(letter))
    ).drop(pos, number)
    return df if letter_out else df.drop(letter)


def voucher_problems(df: DataFrame, letter_col: str, pos_col: str, number_col: str) -> F.Column:
    """Names of unusable voucher parts ('letter', 'point_of_sale', 'number'), joined by ', '."""
    return F.concat_ws(
        ", ",
        F.when(F.col(letter_col) == "", F.lit("letter")),
        F.when(~readable_integer(F.col(pos_col)), F.lit("point_of_sale")),
        F.when(~readable_integer(F.col(number_col)), F.lit("number")),
    )
