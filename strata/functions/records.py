"""Reading brewery records out of raw JSON text.

A landed line, or an element of a fetched page, is parsed once into a
``map<string,string>``.  The map gives everything the layers need:

* field values by exact, case-sensitive key, with JSON escapes decoded and
  numbers, booleans, objects and arrays kept as their JSON text;
* an absent key and a JSON ``null`` both read as null;
* the set of keys a record carries, for required-column checks;
* a null map when the text is not one JSON object (truncated, an array, a bare
  scalar), so such a line becomes a record whose every field is null.

All of it runs inside the JVM; no Python touches a row.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType

# The five fields every bronze record must carry, in check order.
REQUIRED_FIELDS = ("id", "name", "brewery_type", "state", "city")

FIELD_MAP = MapType(StringType(), StringType())

# The value of a field that is a number with a fraction or exponent, which a parser would write anew.
# It starts with the quote that ends the name, as a search for one character is quick.
FRACTION = r'"(?<!\\")(\s*+:\s*+)(-?[0-9]++(?![,}\s])[0-9.eE+-]++)(?=\s*[,}])'

# How a number that a parser wrote anew starts, or an object, which may hold one, in any line of a text.
WRITTEN_ANEW = r'(?m)^(?:-?[0-9]++[.E]|"?-?Infinity|\{)'

PARSED_ONCE = "objects array<map<string,string>>, damaged string"


def is_blank(line: Column | str) -> Column:
    """True when the text is empty or holds only white space."""
    col = F.col(line) if isinstance(line, str) else line
    # Nearly every line starts with a brace, which is quicker to see than that it is not all white space.
    return F.coalesce(~col.startswith("{") & col.rlike(r"^\s*$"), F.lit(True))


def is_one_object(text: Column | str) -> Column:
    """True when the text starts with a JSON object and holds nothing after it.

    A parser stops where the first value ends.  As the only element of an array, and as the
    first of two, the value can only be counted right if it is the whole text.  The second count
    is for texts with a closing bracket, which could end the array early.
    """
    col = F.col(text) if isinstance(text, str) else text
    elements = lambda end: F.json_array_length(F.concat(F.lit("["), col, F.lit(end)))
    whole = ~col.contains("]") | (elements(",0]") == 2)
    return F.coalesce(col.rlike(r"^\s*\{") & (elements("]") == 1) & whole, F.lit(False))


def fields_of(text: Column | str) -> Column:
    """Parse JSON text into a map of field name to text value, or null.

    Names and texts must be in double quotes, and nothing may follow the object.  Numbers keep
    the digits they are written with.
    """
    col = F.col(text) if isinstance(text, str) else text
    as_written = F.regexp_replace(col, FRACTION, '"$1"$2"')
    return F.when(is_one_object(col), F.from_json(as_written, FIELD_MAP, {"allowSingleQuotes": "false"}))


def with_fields_read_once(records: DataFrame, text: str, names: Sequence[str], out: str) -> DataFrame:
    """Add ``out``, a map of the fields in a text column whose values for ``names`` are those of :func:`fields_of`.

    A text is parsed once, as the only element of an array, which also tells if it is one object.
    :func:`fields_of` reads the few left in doubt: those with a closing bracket, which could end the array
    early, those that do not parse, and those where one of ``names`` may be a number written anew.
    Other values may be such numbers.

    Store or aggregate the result before filtering it by a field: Spark moves a filter before the
    parsing, which it then repeats.
    """
    col = F.col(text)
    options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "columnNameOfCorruptRecord": "damaged"}
    parsed = F.from_json(F.concat(F.lit('{"objects":['), col, F.lit("]}")), PARSED_ONCE, options)
    records = records.withColumn(out, parsed)
    objects = F.col(out)["objects"]
    first = F.get(objects, F.lit(0))
    sure = F.col(out)["damaged"].isNull() & (F.size(objects) == 1) & ~col.contains("]") & first.isNotNull()
    # One search through all values takes far less time than one for each.
    sure &= ~F.concat_ws("\n", *[first[name] for name in names]).rlike(WRITTEN_ANEW)
    return records.withColumn(out, F.when(sure, first).otherwise(fields_of(col)))


def is_object(fields: Column | str) -> Column:
    """True when the parsed text was one JSON object."""
    col = F.col(fields) if isinstance(fields, str) else fields
    return col.isNotNull()


def field(fields: Column | str, name: str) -> Column:
    """Value of one field by exact key; null when absent, null or unparsed."""
    col = F.col(fields) if isinstance(fields, str) else fields
    return col.getItem(name)


def has_key(fields: Column | str, name: str) -> Column:
    """True when the record carries the key, even with a null value."""
    col = F.col(fields) if isinstance(fields, str) else fields
    return F.coalesce(F.map_contains_key(col, F.lit(name)), F.lit(False))


def object_keys_text(fields: Column | str) -> Column:
    """The record's keys as an array, empty for a malformed record."""
    col = F.col(fields) if isinstance(fields, str) else fields
    return F.coalesce(F.map_keys(col), F.array().cast("array<string>"))
