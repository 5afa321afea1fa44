"""The feed data source gives the rows of the batch decoder, in batches and as a restarted stream."""

import os

from headway.plans import ingestion
from headway.sources.feed_format import FORMAT, register_feed_format
from headway.sources.tables import RawTables
from tests.conftest import data_root, rows_of_spark


def land(folder, files):
    os.makedirs(folder, exist_ok=True)
    for path, content in files:
        with open(os.path.join(folder, os.path.basename(path)), "wb") as file:
            file.write(content)


def test_batch_and_restarted_stream_equal_the_decoder(spark, scratch):
    root = data_root("sf0.001")
    files = [(r.path, bytes(r.content)) for r in RawTables(spark, root).feed_payloads.collect()]
    assert len({os.path.basename(path) for path, _ in files}) == len(files)
    expected = rows_of_spark(ingestion.flatten_feed_payloads(spark, root))
    register_feed_format(spark)
    for wave in (files[::2], files[1::2]):
        land(f"{scratch}/landing", wave)
        stream = spark.readStream.format(FORMAT).options(settleSeconds=0, filesPerTask=7).load(f"{scratch}/landing")
        stream.writeStream.format("parquet").option("checkpointLocation", f"{scratch}/checkpoint").option(
            "path", f"{scratch}/rows").trigger(availableNow=True).start().awaitTermination()
    assert rows_of_spark(spark.read.parquet(f"{scratch}/rows")) == expected
    assert rows_of_spark(spark.read.format(FORMAT).load(f"{scratch}/landing")) == expected
    assert spark.read.format(FORMAT).load(f"{scratch}/missing").count() == 0
