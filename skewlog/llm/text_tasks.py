"""Python work on a table's texts, one text at a time.

Python workers run the tasks of many jobs one after another, and every executor
has several of them.  So a task keeps its texts in Arrow's memory instead of
turning a whole batch into Python strings, and its caches end with it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

# Results of so many characters of text are held before they leave as one Arrow batch.
BATCH_CHARACTERS = 2_000_000


def map_texts(docs: DataFrame, columns: dict[str, pa.DataType], schema: str, start: Callable[[], Callable[[str], tuple]]) -> DataFrame:
    """``docs`` with new ``columns`` in place of its last column, the text; a null text is read as empty.

    ``start`` is called once a task and returns the function that gives a text's
    values; whatever that function remembers is dropped when the task ends.
    """
    *kept, _ = docs.schema
    names = [*(field.name for field in kept), *columns]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = start()
        for batch in batches:
            *before, texts = batch.columns
            rows, first, held = [], 0, 0
            for k, value in enumerate(texts, 1):
                value = value.as_py() or ""
                rows.append(row(value))
                held += len(value)
                if held >= BATCH_CHARACTERS or k == len(batch):
                    arrays = [pa.array(v, kind) for v, kind in zip(zip(*rows), columns.values())]
                    yield pa.RecordBatch.from_arrays([*(c.slice(first, len(rows)) for c in before), *arrays], names)
                    rows, first, held = [], k, 0

    fields = [f"`{field.name}` {field.dataType.simpleString()}" for field in kept]
    return docs.mapInArrow(run, ", ".join([*fields, schema]))
