"""String functions for strict JSON parsing and name normalisation."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from obsflow.functions.columns import ColumnOrName

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unparsed",
}


def parse_json_object(text: Column, schema: str) -> Column:
    """Parse ``text``, returning null unless it is exactly one JSON object matching ``schema``.

    On its own, ``from_json`` ignores content after the first value and keeps partial results.
    Wrapping the text in an array with a trailing null sentinel detects both cases. The wrapper
    ends with a checksum of the text, which input that closes the wrapper early can't forge.
    """
    checksum = F.xxhash64(text)
    wrapped = F.concat(
        F.lit('{"items":['), text, F.lit(',null],"seal":'), checksum, F.lit("}")
    )
    wrapper_schema = f"items array<{schema}>, seal long, unparsed string"
    parsed = F.from_json(wrapped, wrapper_schema, _STRICT_JSON_OPTIONS)

    def unwrap_if_valid(result: Column) -> Column:
        items = result["items"]
        is_well_formed = (
            result.unparsed.isNull() & (F.size(items) == 2) & F.get(items, 1).isNull()
        )
        return F.when(is_well_formed & (result.seal == checksum), F.get(items, 0))

    return F.transform(F.array(parsed), unwrap_if_valid)[0]


def normalize_name(name: ColumnOrName) -> Column:
    """Trim surrounding spaces, convert to lowercase and apply Unicode NFC normalisation.

    Spark has no built-in normalisation, so this uses a pandas UDF; apply it to distinct names.
    """

    @F.pandas_udf("string")
    def normalize(names: pd.Series) -> pd.Series:
        return names.str.strip(" ").str.lower().str.normalize("NFC")

    return normalize(name)
