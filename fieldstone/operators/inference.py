"""Applying a caller-supplied model to a table, once per distinct input, without failing the job.

The model is a per-item Python callable (an OCR, translation or speech client, or a local
model). The job:

1. names each non-NULL input by a SHA-256 digest and keeps one copy of it (de-duplicated on every
   partition before the shuffle, so a value held by a third of all rows is one item);
2. calls the model on them with ``mapInPandas`` in small Arrow batches on the executors, building the
   model once per task with ``make_model()`` and turning exceptions into an ``error`` value;
3. stores digests and results (``checkpoint`` into the shared checkpoint folder) before anything
   reads them, so a retried task or a second action never calls the model again for stored results;
4. joins the results back to every row on the digest, so payloads meet neither join nor checkpoint.

NULL inputs get NULL output and NULL error without a call, and take no part in the join. A model that
needs more than the input, such as a text's language, gets it from ``context`` columns; an input is then
distinct together with them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

import fieldstone
from fieldstone.session import checkpoint_dir, ship_package

ModelFactory = Callable[[], Callable[..., object]]

#: Inputs in one Arrow batch. Long texts or recordings are held several times over while a batch is
#: worked on, so this bounds a Python worker's memory, however many inputs a task has.
BATCH_INPUTS = 256
BATCH_CONF = "spark.sql.execution.arrow.maxRecordsPerBatch"


def _describe(exc: BaseException) -> str:
    text = f"{type(exc).__name__}: {exc}"
    return text if text.strip() else type(exc).__name__


def _call_batches(make_model: ModelFactory):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = make_model()
        for batch in batches:
            outputs, errors = [], []
            for value, context in zip(batch["_input"], batch["_context"]):
                try:
                    outputs.append(model(value, *context))
                    errors.append(None)
                except Exception as exc:
                    outputs.append(None)
                    errors.append(_describe(exc))
            yield pd.DataFrame({"_digest": batch["_digest"], "output": outputs, "error": errors})
    return run


def enrich(df: DataFrame, make_model: ModelFactory, input_col: str | Column, output_type: str = "string",
           output: str = "output", error: str = "error", context: Sequence[Column] = ()) -> DataFrame:
    """``df`` plus ``output`` and ``error`` from the model applied to ``input_col``, a text or binary value.

    The model gets the text columns ``context`` as further arguments.
    """
    checkpoint_dir(df.sparkSession)
    ship_package(df.sparkSession, fieldstone)
    ship_package(df.sparkSession, make_model.__module__)
    value = F.col(input_col) if isinstance(input_col, str) else input_col
    parts = [F.coalesce(F.sha2(c.cast("binary"), 256), F.lit("NULL")) for c in (value, *context)]
    digest = (F.sha2(F.concat_ws(",", *parts), 256) if context else parts[0]).alias("_digest")
    known = F.array(*context).cast("array<string>").alias("_context")
    inputs = df.where(value.isNotNull()).select(digest, value.alias("_input"), known).dropDuplicates(["_digest"])
    spark = df.sparkSession
    usual = spark.conf.get(BATCH_CONF)
    # No limit is written as zero or less.
    spark.conf.set(BATCH_CONF, str(min(int(usual), BATCH_INPUTS) if int(usual) > 0 else BATCH_INPUTS))
    try:
        results = inputs.mapInPandas(_call_batches(make_model), f"_digest string, output {output_type}, error string").checkpoint(eager=True)
    finally:
        spark.conf.set(BATCH_CONF, usual)
    results = results.withColumnsRenamed({"output": output, "error": error})
    called = df.where(value.isNotNull()).select("*", digest).join(results, "_digest", "left").drop("_digest")
    return called.unionByName(df.where(value.isNull()), allowMissingColumns=True)
