"""Fake HTTP endpoint: real ``requests`` sessions whose transport adapter responds in-process and logs to a folder."""

import io
import json
import sys
import time
import uuid
from collections import Counter
from pathlib import Path

import requests
from pyspark import TaskContext, cloudpickle

from rosterflow.sources.endpoint import Endpoint

cloudpickle.register_pickle_by_value(sys.modules[__name__])

URL = "https://intake.invalid/customer"


def by_row_id(row: dict, attempt_no: int) -> int:
    """Return 500 for row IDs ending in 3, raise a timeout for those ending in 7, and return 200 otherwise."""
    last_digit = int(row["row_id"]) % 10
    if last_digit == 7:
        raise requests.ReadTimeout("read timed out")
    return 500 if last_digit == 3 else 200


class _Adapter(requests.adapters.BaseAdapter):
    def __init__(self, responder, log_folder: Path, headers):
        super().__init__()
        self.headers = headers
        self.answer = responder
        self.log = log_folder / uuid.uuid4().hex
        self.attempts = Counter()

    def send(self, request, timeout=None, **_):
        row = json.loads(request.body)
        call = [request.method, request.url, request.headers["Content-Type"], timeout]
        entry = {
            "row": row,
            "call": call,
            "at": time.time(),
            "partition": TaskContext.get().partitionId(),
        }
        with self.log.open("a") as log_file:
            print(json.dumps(entry), file=log_file)
        self.attempts[request.body] += 1
        response = requests.Response()
        response.status_code, response.raw = (
            self.answer(row, self.attempts[request.body]),
            io.BytesIO(),
        )
        response.headers.update(self.headers)
        return response

    def close(self):
        self.attempts.clear()


class FakeEndpoint:
    """Test endpoint. ``responder(row, attempt_no)`` runs on the executors and returns an HTTP status or raises."""

    def __init__(self, tmp_path: Path, responder=by_row_id, headers=()):
        self.log_folder = log_folder = tmp_path / f"requests-{uuid.uuid4().hex}"
        log_folder.mkdir()

        def open_session():
            session = requests.Session()
            session.trust_env = False
            session.mount("https://", _Adapter(responder, log_folder, headers))
            return session

        self.endpoint = Endpoint(URL, open_session=open_session)

    def requests(self) -> list[dict]:
        """Return all requests logged so far."""
        return [
            json.loads(line)
            for path in self.log_folder.iterdir()
            for line in path.read_text().splitlines()
        ]

    def posts_per_row(self) -> Counter:
        """Return the number of POST requests per row ID."""
        return Counter(int(request["row"]["row_id"]) for request in self.requests())
