"""What JSON lines hold when nobody has declared a schema: every field, its types, how often."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SEEN = "line string, path string, type string, n_records long, n_values long"


def json_field_report(spark: SparkSession, lines_path: str, out_dir: str) -> DataFrame:
    """Per field path and JSON type in a folder of text lines: ``path, type, n_records, n_values``.

    A record is a line that, without white space around it and one trailing comma, is one
    JSON object. ``a.b`` is a field of the object in ``a`` and ``a[]`` an element of the
    array in ``a``. Types are string, number, boolean, null, array and object. Of a field
    that an object repeats, the last value counts. ``n_records`` counts the records with
    such a value and ``n_values`` all such values.

    Text is read once. Each batch of lines is counted where it is read, so only its
    distinct paths are written, with the lines that are no record: they are in
    ``out_dir/valid=false``, column ``line``. The folder must not exist yet.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # all it needs is in here, so executors need not have this package
        import json
        from collections import Counter

        types = {str: "string", float: "number", bool: "boolean", type(None): "null", list: "array", dict: "object"}

        def refuse(constant: str) -> None:
            raise ValueError(f"{constant} is not JSON")

        def values(record: dict) -> Iterator[tuple[str, str]]:
            left = [("", record)]
            while left:
                path, value = left.pop()
                if isinstance(value, dict):
                    inner = [(f"{path}.{name}" if value is not record else name, v) for name, v in value.items()]
                else:
                    inner = [(f"{path}[]", v) for v in value]
                for at, v in inner:
                    yield at, types[type(v)]
                left += [(at, v) for at, v in inner if isinstance(v, (dict, list))]

        for batch in batches:
            records, total, bad = Counter(), Counter(), []
            for line in batch.column(0).to_pylist():
                try:
                    record = json.loads((line or "").strip(" \t\n\v\f\r").removesuffix(","), parse_int=float, parse_constant=refuse)
                except (ValueError, RecursionError):
                    record = None
                if isinstance(record, dict):
                    here = Counter(values(record))
                    total.update(here)
                    records.update(here.keys())
                else:
                    bad.append(line)
            none = [None] * len(bad)
            # half a surrogate pair, which JSON can escape, has no UTF-8 form
            paths = [path.encode("utf-8", "replace").decode() for path, _ in total]
            columns = [bad + [None] * len(total), none + paths, none + [t for _, t in total], none + [records[k] for k in total], none + list(total.values())]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [pa.string()] * 3 + [pa.int64()] * 2)],
                                             ["line", "path", "type", "n_records", "n_values"])

    seen = spark.read.text(lines_path).mapInArrow(count, _SEEN)
    seen.withColumn("valid", F.col("path").isNotNull()).write.mode("errorifexists").partitionBy("valid").parquet(out_dir)
    counted = spark.read.schema(f"{_SEEN}, valid boolean").parquet(out_dir).where("valid")
    return counted.groupBy("path", "type").agg(F.sum("n_records").alias("n_records"), F.sum("n_values").alias("n_values"))
