import os
import uuid

from pyspark.sql import functions as F

from fieldstone.operators import inference
from fieldstone.operators.inference import enrich


def recording_model(folder):
    """A model made up for the test: it upper-cases text, fails on 'bad', and leaves a file for each call."""
    def make():
        def call(value):
            open(os.path.join(folder, uuid.uuid4().hex), "w").close()
            if value == "bad":
                raise ValueError("cannot read")
            return value.upper()
        return call
    return make


def test_each_distinct_input_is_sent_once(spark, scratch_dir):
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(["a", "b", "a", None, "bad", "a", None, ""])], "id long, text string")
    got = enrich(rows, recording_model(scratch_dir), "text")
    for _ in range(2):
        assert [(r.output, r.error) for r in got.orderBy("id").collect()] == [
            ("A", None), ("B", None), ("A", None), (None, None), (None, "ValueError: cannot read"), ("A", None), (None, None), ("", None)]
    assert len(os.listdir(scratch_dir)) == 4


def test_a_worker_holds_few_inputs_at_a_time(spark, monkeypatch):
    """Batches stay small however many inputs a task has, and the session keeps its own setting."""
    def batch_sizes(make_model):
        def run(batches):
            for batch in batches:
                yield batch[["_digest"]].assign(output=str(len(batch)), error=None)
        return run
    monkeypatch.setattr(inference, "_call_batches", batch_sizes)
    usual = spark.conf.get(inference.BATCH_CONF)
    got = enrich(spark.range(5000).select(F.col("id").cast("string").alias("text")), recording_model(""), "text")
    assert got.agg(F.max(F.col("output").cast("int"))).first()[0] == 256
    assert spark.conf.get(inference.BATCH_CONF) == usual
