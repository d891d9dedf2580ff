"""Web archives in Zstandard-compressed WARC files: writing pages and reading records back.

A file begins with a skippable frame that holds the compression dictionary of its records, followed by one
Zstandard frame per record, so that records can be decompressed one at a time.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludica.llm.files import new_file, one_task_each, open_file
from ludica.sources.storage import materialize

DICTIONARY_FRAME = 0x184D2A5D
ZSTD_FRAME = b"\x28\xb5\x2f\xfd"
# The dictionary of a file is trained on its first records, up to this many bytes of them.
SAMPLE_BYTES = 2_000_000
DICTIONARY_BYTES = 32_768
READ_BYTES = 1 << 16
BATCH_BYTES = 16 << 20

RECORD = ("record_id string, record_type string, target_uri string, refers_to string, payload_digest string, "
          "payload_bytes long, payload binary, problem string")


def base32_sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def page_record(page_id: int | None, url: str | None, payload: bytes, original: int | None, is_revisit: bool,
                date: str) -> bytes:
    """One WARC record; a revisit has the headers of the response, but not the payload seen before."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (b"" if is_revisit else payload)
    name = "" if page_id is None else page_id
    headers = {"WARC-Type": "revisit" if is_revisit else "response", "WARC-Record-ID": f"<urn:page:{name}>",
               "WARC-Date": date, "WARC-Payload-Digest": f"sha1:{base32_sha1(payload)}"}
    if url is not None:
        headers["WARC-Target-URI"] = quote(url, safe="!#$%&'()*+,/:;=?@[]~")
    if is_revisit:
        headers["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        headers["WARC-Refers-To"] = f"<urn:page:{original}>"
    headers |= {"Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    lines = "".join(f"{key}: {value}\r\n" for key, value in headers.items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, least_revisit_bytes: int = 0, date: str | None = None) -> DataFrame:
    """Write one record per page to ``folder`` and return the written list of files: file, n_records.

    ``pages`` needs page_id, url and html; a null html counts as empty. Of pages with equal payloads of at
    least ``least_revisit_bytes`` bytes, the one with the largest page_id is a response and the others are
    revisits of it; smaller payloads are always responses. Pages without an id are revisits where another
    equal page has one. Rows that repeat a page_id repeat its record. An empty table gives no files.
    """
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", payload.alias("payload"))
    pages = pages.withColumn("digest", F.sha1("payload"))
    # Only payloads that occur more than once are listed, each once.
    seen_again = (pages.where(F.octet_length("payload") >= least_revisit_bytes).groupBy("digest")
                  .agg(F.max("page_id").alias("original"), F.count(F.lit(1)).alias("n"))
                  .where("n > 1 and original is not null").drop("n"))
    marked = (pages.join(seen_again, "digest", "left")
              .withColumn("is_revisit", F.col("original").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("original")))
              .select("page_id", "url", "payload", "original", "is_revisit"))

    def records(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                yield page_record(*[column[row].as_py() for column in batch.columns], date)

    def write(batches):
        made = records(batches)
        sample, size = [], 0
        for record in made:
            sample.append(record)
            size += len(record)
            if size >= SAMPLE_BYTES:
                break
        if not sample:
            return
        try:
            dictionary = zstandard.train_dictionary(DICTIONARY_BYTES, sample)
        except zstandard.ZstdError:  # too few or too similar records to learn from
            dictionary = zstandard.ZstdCompressionDict(b"".join(sample)[-DICTIONARY_BYTES:],
                                                       dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        packer = zstandard.ZstdCompressor(level=3, dict_data=dictionary)
        stored = zstandard.ZstdCompressor(level=3).compress(dictionary.as_bytes())
        path, out = new_file(folder, ".warc.zst")
        n_records = 0
        with out:
            out.write(struct.pack("<II", DICTIONARY_FRAME, len(stored)) + stored)
            for part in (sample, made):
                for record in part:
                    out.write(packer.compress(record))
                    n_records += 1
        yield pa.RecordBatch.from_pylist([{"file": path, "n_records": n_records}])

    return materialize(marked.mapInArrow(write, "file string, n_records long"), f"{folder}/files.parquet")


def read_frames(file):
    """Each record's bytes, with what is wrong with it; after a damaged frame the next one is looked for."""
    data = file.read(8)
    dictionary = None
    if len(data) == 8 and struct.unpack("<II", data)[0] == DICTIONARY_FRAME:
        stored = file.read(struct.unpack("<II", data)[1])
        if stored.startswith(ZSTD_FRAME):
            stored = zstandard.ZstdDecompressor().decompress(stored, max_output_size=1 << 27)
        dictionary = zstandard.ZstdCompressionDict(stored)
        data = b""
    decompressor = zstandard.ZstdDecompressor(dict_data=dictionary) if dictionary else zstandard.ZstdDecompressor()
    while data or (data := file.read(READ_BYTES)):
        frame, pieces, packed, problem = decompressor.decompressobj(), [], [], None
        try:
            while data:
                packed.append(data)
                pieces.append(frame.decompress(data))
                data = frame.unused_data if frame.eof else file.read(READ_BYTES)
                if frame.eof:
                    break
        except zstandard.ZstdError as error:
            problem = f"damaged frame: {error}"
        if not problem and not frame.eof:
            problem = "the file ends inside a frame"
        yield b"".join(pieces), problem
        if problem:
            # A damaged frame may have taken in the ones behind it, so the search begins right after its start.
            data = b"".join(packed)[1:]
            while (start := data.find(ZSTD_FRAME)) < 0 and (more := file.read(READ_BYTES)):
                data = data[-3:] + more
            data = data[start:] if start >= 0 else b""


def parse_record(record: bytes, problem: str | None = None) -> dict:
    """Fields of one WARC record; ``problem`` says what is wrong with a record that breaks the format."""
    head, found, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8", "replace").split("\r\n")
    headers = {key.strip().lower(): value.strip() for key, _, value in (line.partition(":") for line in lines)}
    length = headers.get("content-length", "")
    block = rest[:int(length)] if length.isdigit() else rest
    http, _, payload = block.partition(b"\r\n\r\n")
    record_type = headers.get("warc-type")
    digest = headers.get("warc-payload-digest", "").removeprefix("sha1:") or None
    told = [value for key, _, value in (line.partition(b":") for line in http.split(b"\r\n"))
            if key.strip().lower() == b"content-length"]
    size = int(told[0]) if told and told[0].strip().isdigit() else len(payload)
    if not problem:
        if not found or not version.startswith("WARC/1."):
            problem = "no WARC header"
        elif missing := {"warc-type", "warc-record-id", "warc-date", "content-length"} - set(headers):
            problem = f"missing header: {', '.join(sorted(missing))}"
        elif not length.isdigit() or rest[int(length):] != b"\r\n\r\n":
            problem = "the record does not have the stated length"
        elif record_type == "response" and size != len(payload):
            problem = "the payload does not have the stated length"
        elif record_type == "response" and digest and digest != base32_sha1(payload):
            problem = "the payload does not have the stated digest"
    return {"record_id": headers.get("warc-record-id"), "record_type": record_type,
            "target_uri": headers.get("warc-target-uri"), "refers_to": headers.get("warc-refers-to"),
            "payload_digest": digest, "payload_bytes": size, "payload": payload, "problem": problem}


def read_archives(files: DataFrame) -> DataFrame:
    """All records of the archives listed in ``files`` (column file), one row each; see RECORD for the columns.

    ``payload_bytes`` and ``payload_digest`` of a revisit are those of the payload that it refers to. A
    record that breaks the format is returned with its problem, and so is what can be read of a damaged frame;
    reading goes on with the next frame of the file.
    """
    def read(batches):
        names = [field.split()[0] for field in RECORD.split(", ")]
        schema = pa.schema([(n, pa.int64() if n == "payload_bytes" else pa.binary() if n == "payload" else pa.string())
                            for n in names])
        for batch in batches:
            for path in batch.column(0).to_pylist():
                rows, size = [], 0
                with open_file(path) as file:
                    for record, problem in read_frames(file):
                        rows.append(parse_record(record, problem))
                        size += len(record)
                        if size >= BATCH_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    return one_task_each(files.select("file"), "file").mapInArrow(read, RECORD)
