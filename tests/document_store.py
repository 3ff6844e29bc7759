"""A stand-in for a document store, with the options and behaviour of its Spark connector.

Documents lie in pickled files below the option ``connection.uri``; a later one with the
same ``_id`` replaces the earlier where the writer asks for it.
"""

from __future__ import annotations

import pickle
import sys
import time
import uuid
from pathlib import Path

from pyspark import cloudpickle
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceWriter, WriterCommitMessage


# Spark's Python workers cannot import this folder.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class DocumentStore(DataSource):
    @classmethod
    def name(cls):
        return "mongodb"

    def folder(self):
        return Path(self.options["connection.uri"]) / self.options["collection"]

    def reader(self, schema):
        return Reader(self.folder(), schema.fieldNames())

    def writer(self, schema, overwrite):
        return Writer(self.folder(), overwrite, self.options.get("upsertdocument", self.options.get("upsertDocument")) == "true")


class Reader(DataSourceReader):
    def __init__(self, folder, names):
        self.folder, self.names = folder, names

    def read(self, partition):
        documents = {}
        for file in sorted(self.folder.glob("*.done")):
            overwrite, upsert, rows = pickle.loads(file.read_bytes())
            if overwrite:
                documents.clear()
            for row in rows:
                if not upsert and row["_id"] in documents:
                    raise ValueError(f"duplicate _id {row['_id']}")
                documents[row["_id"]] = row
        for row in documents.values():
            yield tuple(row.get(name) for name in self.names)


class Written(WriterCommitMessage):
    def __init__(self, rows):
        self.rows = rows


class Writer(DataSourceWriter):
    def __init__(self, folder, overwrite, upsert):
        self.folder, self.overwrite, self.upsert = folder, overwrite, upsert

    def write(self, iterator):
        return Written([{name: row[name] for name in row.__fields__} for row in iterator])

    def commit(self, messages):
        self.folder.mkdir(parents=True, exist_ok=True)
        rows = [row for message in messages for row in message.rows]
        content = pickle.dumps((self.overwrite, self.upsert, rows))
        (self.folder / f"{time.time_ns()}-{uuid.uuid4().hex}.done").write_bytes(content)
