"""Landed ZIP archives: listing, member choice and decoding on the executors.

The landing folder is read as a binary-file table (``path``, ``content`` and
friends, as ``spark.read.format("binaryFile")`` gives).  ZIPs cannot be split,
so each archive is decoded by one Python task, line by line.  Its status record
comes last, and readers keep only the lines of archives whose status is ``ok``,
so an archive that fails midway contributes none.  Everything after decoding is
plain Spark.
"""

from __future__ import annotations

import io
import itertools
import re
import sys
import zipfile
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerlake.functions.periods import file_name
from ledgerlake.sources.staging import staged

LEDGER_FOLDER = "/landing/ans/contabeis/"
REGISTRY_FOLDER = "/landing/ans/contabeis/cadastro/"

STATUS_OK = "ok"
STATUS_NOT_ZIP = "not_zip"
STATUS_NO_MEMBER = "no_member"
STATUS_NO_PERIOD = "no_period"

# Kinds of decoded records; an archive's status record comes last.
RECORD_HEADER, RECORD_LINE, RECORD_STATUS = "header", "line", "status"
DECODED_SCHEMA = ("source_file string, path string, member string, record string, status string, "
                  "line_no bigint, fields array<string>")

BATCH_ROWS = 20_000
_QUOTED = re.compile(r'"([^"]*(?:""[^"]*)*)(?:"|$)')

# The decoder runs in Python workers that may not have this package installed;
# ship this module's functions by value with the task instead.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def read_landing_folder(spark: SparkSession, folder: str) -> DataFrame:
    """A real landing folder as the archive table (``modificationTime`` renamed)."""
    return spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder) \
        .withColumnRenamed("modificationTime", "modification_time")


SCHEME = r"^[a-zA-Z][a-zA-Z0-9+.-]*:(//[^/]*)?(?=/)"


def parent_folder(path) -> "F.Column":
    """The folder of a path, without a scheme such as ``file:`` or ``s3a://bucket``."""
    return F.regexp_replace(F.regexp_extract(path, r"^(.*/)[^/]*$", 1), SCHEME, "")


def folder_name(folder: str) -> str:
    """A folder given by a caller as :func:`parent_folder` writes it."""
    return re.sub(SCHEME, "", folder).rstrip("/") + "/"


def landed_ledger_archives(archives: DataFrame, folder: str = LEDGER_FOLDER) -> DataFrame:
    """Archives lying directly in ``folder`` whose name ends in ``.zip`` (case-sensitive)."""
    return archives.filter((parent_folder(F.col("path")) == folder)
                           & F.col("path").endswith(".zip")) \
        .withColumn("source_file", file_name(F.col("path")))


def landed_registry_archives(archives: DataFrame, folder: str = REGISTRY_FOLDER, plain: bool = False) -> DataFrame:
    """Zipped registry files anywhere under ``folder``; with ``plain``, unzipped ``.csv`` files too."""
    name = F.col("path")
    wanted = name.endswith(".zip") | name.endswith(".csv") if plain else name.endswith(".zip")
    return archives.filter(parent_folder(name).startswith(folder) & wanted).withColumn("source_file", file_name(name))


def is_ledger_member(name: str) -> bool:
    lowered = name.lower()
    return (not name.endswith("/") and "__MACOSX" not in name
            and (lowered.endswith(".csv") or lowered.endswith(".txt")))


def is_registry_member(name: str) -> bool:
    return name.endswith(".csv")


def split_fields(line: str) -> list[str]:
    """One line split on ``;`` with ``"`` quoting (a doubled quote is a quote).

    Only a quote that opens a field quotes it; text after the closing quote belongs to the field.
    """
    if '"' not in line:
        return line.split(";")
    fields, start = [], 0
    while True:
        quoted = _QUOTED.match(line, start)
        end = line.find(";", quoted.end() if quoted else start)
        end = len(line) if end < 0 else end
        if quoted:
            fields.append(quoted[1].replace('""', '"') + line[quoted.end():end])
        else:
            fields.append(line[start:end])
        if end == len(line):
            return fields
        start = end + 1


def _charset_of(open_member, charset: str) -> str:
    """``auto`` is UTF-8 if all bytes are valid UTF-8, else ISO-8859-1."""
    if charset != "auto":
        return charset
    try:
        with io.TextIOWrapper(open_member(), "utf-8") as text:
            while text.read(1 << 20):
                pass
        return "utf-8"
    except UnicodeDecodeError:
        return "iso-8859-1"


def member_lines(open_member, charset: str) -> Iterator[str]:
    """Lines at CRLF or LF, one at a time; a final line break does not start another line."""
    with io.TextIOWrapper(open_member(), _charset_of(open_member, charset), newline="\n") as text:
        for line in text:
            yield line.removesuffix("\n").removesuffix("\r") if line.endswith("\n") else line


def _records(source_file: str, path: str, content: bytes, pick, charset: str, names_only: bool) -> Iterator[tuple]:
    """The header and line records of one file, then its status record.

    A member that fails midway ends with another status than ``ok``; readers drop its records.
    """
    def status(value: str, member: str | None = None) -> tuple:
        return source_file, path, member, RECORD_STATUS, value, 0, None

    member, open_member = file_name_of(path), lambda: io.BytesIO(content)
    if not (pick is is_registry_member and is_registry_member(path)):
        try:
            archive = zipfile.ZipFile(io.BytesIO(content))
            member = next((info.filename for info in archive.infolist() if pick(info.filename)), None)
        except (zipfile.BadZipFile, ValueError, NotImplementedError, OSError):
            yield status(STATUS_NOT_ZIP)
            return
        if member is None:
            yield status(STATUS_NO_MEMBER)
            return
        open_member = lambda: archive.open(member)
    try:
        if not names_only:
            for number, line in enumerate(member_lines(open_member, charset), start=1):
                yield source_file, path, member, RECORD_HEADER if number == 1 else RECORD_LINE, None, number, split_fields(line)
        yield status(STATUS_OK, member)
    except (zipfile.BadZipFile, zlib.error, EOFError, NotImplementedError, RuntimeError, OSError, UnicodeDecodeError):
        yield status(STATUS_NOT_ZIP, member)


def file_name_of(path: str) -> str:
    return path.rpartition("/")[2]


def _decoder(pick, charset: str, names_only: bool):
    columns = ["source_file", "path", "member", "record", "status", "line_no", "fields"]

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for source_file, path, content in zip(batch["source_file"], batch["path"], batch["content"]):
                records = _records(source_file, path, bytes(content), pick, charset, names_only)
                for part in itertools.batched(records, BATCH_ROWS):
                    yield pd.DataFrame(part, columns=columns)
    return decode


def decode_archives(archives: DataFrame, member: str = "ledger", charset: str = "iso-8859-1",
                    names_only: bool = False) -> DataFrame:
    """Decode each archive's chosen member into header, line and status records.

    ``archives`` needs ``source_file, path, content``.  ``member`` picks the
    ledger rule (first ``.csv``/``.txt`` entry outside folders and
    ``__MACOSX``) or the registry rule (first entry ending in ``.csv``; a path
    that itself ends so is read as a plain file).  Lines are read one at a time
    and leave in batches, so a task holds one archive's bytes and one batch.
    ``names_only`` gives the status records without reading the members.
    """
    pick = is_ledger_member if member == "ledger" else is_registry_member
    return archives.select("source_file", "path", "content").repartition(F.col("path")) \
        .mapInPandas(_decoder(pick, charset, names_only), DECODED_SCHEMA)


def stage_decoded(decoded: DataFrame) -> DataFrame:
    """Write decoded records once, a folder per kind of record, and read them back.

    Readers of the few header and status records then open only those files, and Spark knows
    how small they are.
    """
    return staged(decoded, "archive-records", "record")


def _complete(decoded: DataFrame, record: str) -> DataFrame:
    read = decoded.filter((F.col("record") == RECORD_STATUS) & (F.col("status") == STATUS_OK)).select("path")
    return decoded.filter(F.col("record") == record).join(read, "path", "left_semi")


def archive_status(decoded: DataFrame) -> DataFrame:
    """``source_file, path, member, status`` per archive."""
    return decoded.filter(F.col("record") == RECORD_STATUS).select("source_file", "path", "member", "status")


def archive_headers(decoded: DataFrame) -> DataFrame:
    """``source_file, member, names``: line 1 of each completely read member."""
    return _complete(decoded, RECORD_HEADER).select("source_file", "member", F.col("fields").alias("names"))


def archive_lines(decoded: DataFrame) -> DataFrame:
    """``source_file, line_no, fields`` of every line after the header of completely read members."""
    return _complete(decoded, RECORD_LINE).select("source_file", "line_no", "fields")
