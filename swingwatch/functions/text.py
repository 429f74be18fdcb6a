"""String cleaning and parsing for names, labels and counts."""

import unicodedata

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from swingwatch.functions import ColumnOrName

# Unicode whitespace, including no-break spaces and the separators U+001C to U+001F.
# The ideographic space U+3000 is the highest whitespace code point.
WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def strip(text: ColumnOrName) -> Column:
    """Strip Unicode whitespace from both ends. Spark's ``trim`` removes only ASCII spaces."""
    return F.btrim(text, F.lit(WHITESPACE))


def split_lines(text: ColumnOrName, drop_blank: bool = False) -> Column:
    """Split text into an array of stripped lines.

    Empty lines are dropped. Whitespace-only lines become empty strings, or are dropped if
    ``drop_blank`` is set.
    """
    lines = F.transform(F.array_remove(F.split(text, "\n"), ""), strip)
    return F.array_remove(lines, "") if drop_blank else lines


def remove_commas(text: ColumnOrName) -> Column:
    """Remove all commas from the text."""
    return F.replace(text, F.lit(","), F.lit(""))


def parse_count(text: ColumnOrName) -> Column:
    """Parse a count such as ``12,345``, returning null unless it is a valid 64-bit integer."""
    return F.regexp_extract(strip(remove_commas(text)), r"\A[+-]?[0-9]+\z", 0).try_cast(
        "bigint"
    )


def normalise_label(label: ColumnOrName) -> Column:
    """Normalise a label to match a warehouse collation that ignores case and trailing spaces."""
    return F.lower(F.rtrim(label))


def normalise_name(name: ColumnOrName) -> Column:
    """Normalise a name to lowercase Unicode NFC and collapse repeated spaces."""

    @F.arrow_udf("string")
    def compose(names: pa.Array) -> pa.Array:
        nfc_names = [
            text and unicodedata.normalize("NFC", text) for text in names.to_pylist()
        ]
        return pa.array(nfc_names, pa.string())

    return F.regexp_replace(F.lower(compose(name)), " +", " ")
