"""Send batches to an endpoint once, however often the load is stopped and started again.

A ledger in shared storage holds one small file per answered request, written before the next
request goes out.  Every task reads the ledger of its batch first, so a repeated task or a later run
sends only what was never answered.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.config import SUCCESS_CODES
from keelson.operators.sink import answer_rows, few_at_a_time
from keelson.session import ship_code
from keelson.sources.archives import locate

ANSWERS = ("batch_no bigint, attempt_kind string, ids array<string>, status_code int, payload_bytes bigint, "
           "message string")
ANSWER_FIELDS = pa.schema([("batch_no", pa.int64()), ("attempt_kind", pa.string()), ("ids", pa.list_(pa.string())),
                           ("status_code", pa.int32()), ("payload_bytes", pa.int64()), ("message", pa.string())])


class Ledger:
    """Answers to the requests of one batch, by request name."""

    def __init__(self, folder: str, batch_no: int):
        from pyarrow import fs
        self.filesystem, path = locate(folder)
        # Batches spread over a thousand folders, so that none of them grows very long.
        self.path = f"{path}/{batch_no % 1000}/{batch_no}"
        self.answers = {}
        for info in self.filesystem.get_file_info(fs.FileSelector(self.path, allow_not_found=True)):
            if info.base_name.endswith(".json"):
                with self.filesystem.open_input_file(info.path) as f:
                    self.answers[info.base_name[:-len(".json")]] = tuple(json.loads(f.read()))

    def request(self, name: str, transport, payload: bytes) -> tuple[int | None, str]:
        """The answer to a request, which is sent only if the ledger has none.  No answer is noted for one without status."""
        if name not in self.answers:
            status, message = transport.send(payload)
            if status is None:
                return status, message
            # Under its final name a file is always complete.
            self.filesystem.create_dir(self.path)
            unfinished = f"{self.path}/{uuid.uuid4().hex}.part"
            with self.filesystem.open_output_stream(unfinished) as f:
                f.write(json.dumps([status, message]).encode())
            self.filesystem.move(unfinished, f"{self.path}/{name}.json")
            self.answers[name] = (status, message)
        return self.answers[name]


def deliver(batches: DataFrame, transport, ledger: str) -> DataFrame:
    """One row per request of all runs that share the ``ledger`` folder, with the answer to it.

    batches: batch_no and items as ``sink.batches`` gives them; each run must pass the same ones.
    A refused batch of several rows is sent again row by row.  A request without an answer has
    a NULL status, and the next run sends it again.  A request can go out twice only if a task dies
    between its answer and the note of it, or if two copies of a task run side by side, so
    speculative execution must be off.  Run it inside ``rows_at_once``, as ``sink.post_batches``.
    """
    if batches.sparkSession.sparkContext.getConf().get("spark.speculation", "false").lower() == "true":
        raise ValueError("turn spark.speculation off: two copies of a task would send the same requests")
    ship_code()

    def send(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for held in few_at_a_time(parts):
            for batch_no, items in held:
                noted = Ledger(ledger, batch_no)
                out = []

                def request(kind: str, name: str, rows) -> int | None:
                    payload = ("[" + ",".join(r["_json"] for r in rows) + "]").encode("utf-8")
                    status, message = noted.request(name, transport, payload)
                    out.append((batch_no, kind, [r["_id"] for r in rows], status, len(payload), message))
                    return status

                answer = request("batch", "batch", items)
                if answer is not None and answer not in SUCCESS_CODES and len(items) > 1:
                    for r in items:
                        request("row", f"row-{r['_pos']}", [r])
                yield answer_rows(out, ANSWER_FIELDS)

    return batches.select("batch_no", "items").mapInArrow(send, ANSWERS)


def refused_rows(answers: DataFrame, batches: DataFrame) -> DataFrame:
    """Rows that the endpoint refused on their own: id, batch_no, the answer and the row as sent."""
    refused = answers.where((F.size("ids") == 1) & ~F.col("status_code").isin(*SUCCESS_CODES)).select(
        "batch_no", F.col("ids")[0].alias("id"), "status_code", "message")
    sent = batches.select("batch_no", F.inline("items")).select("batch_no", F.col("_id").alias("id"), F.col("_json").alias("row"))
    return refused.join(sent, ["batch_no", "id"]).select("id", "batch_no", "status_code", "message", "row")


def delivery_summary(answers: DataFrame) -> DataFrame:
    """One row: requests answered and not, and rows loaded, refused and still to be sent."""
    rows, status = F.size("ids"), F.col("status_code")
    loaded = status.isin(*SUCCESS_CODES)

    def total(which):
        return F.coalesce(F.sum(F.when(which, rows)), F.lit(0))

    return answers.agg(F.count("status_code").alias("requests_answered"), F.count_if(status.isNull()).alias("requests_unanswered"),
                       total(loaded).alias("rows_loaded"), total(~loaded & (rows == 1)).alias("rows_refused"),
                       total(status.isNull()).alias("rows_unsent"))
