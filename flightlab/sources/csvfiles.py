"""CSV readers: the gzip airport list and the model-variable split files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F



# The CSV parser returns this for an empty unquoted field and "" for a quoted
# empty one, so the two stay apart: the first becomes NULL, the second ''.
UNQUOTED_EMPTY = "\u0000"


def _reader(spark: SparkSession):
    return (spark.read.option("header", True)
            .option("quote", '"').option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("nullValue", UNQUOTED_EMPTY)
            .option("emptyValue", "")
            .option("mode", "PERMISSIVE"))


def read_airport_csv(spark: SparkSession, path: str) -> DataFrame:
    """The airport list from a (gzip) headered CSV; every column as text, names from the header.

    Quoted text keeps commas and surrounding spaces; an empty unquoted field is NULL.
    Gzip files are not splittable, so each file is read by one task; large lists
    should be delivered as several files.
    """
    header = spark.read.text(path).first()["value"]
    names = [h.strip().strip('"') for h in header.split(",")]
    schema = ", ".join(f"`{n}` string" for n in names)
    return _reader(spark).schema(schema).csv(path)


MODEL_CSV_COLUMNS = ["ONTIME", "DEP_DELAY", "TAXI_OUT", "DISTANCE", "CARRIER", "ORIGIN", "DEST"]


def read_model_csv(spark: SparkSession, pattern: str, sampling_ratio: float = 1.0) -> DataFrame:
    """Model-variable CSV files matched by ``pattern``, types inferred from the text.

    Column names are lower-cased.  Inference reads the files once before the
    scan; ``sampling_ratio`` below 1 bounds that cost on very large splits.
    """
    df = (_reader(spark).option("inferSchema", True).option("samplingRatio", sampling_ratio)
          .csv(pattern))
    return df.select(*[F.col(c).alias(c.lower()) for c in df.columns])
