"""Fake model backends that record requests and return synthetic replies."""

import json
import uuid
from pathlib import Path

from careloom.operators.models.backends import Backend


class CallLog:
    """Records backend requests in a shared folder so they can be collected across worker processes."""

    def __init__(self, folder):
        self.folder = Path(folder)
        self.folder.mkdir()
        self.read = set()

    def backend(self, name, reply_fn, **parameters):
        folder = self.folder

        def handle_request(request, **_):
            payload = (
                request.decode(errors="replace")
                if isinstance(request, bytes)
                else request
            )
            (folder / uuid.uuid4().hex).write_text(json.dumps([name, payload]))
            return reply_fn(request)

        return Backend.of(name, handle_request, **parameters)

    def new_calls(self):
        """Return the sorted ``(backend, request)`` pairs recorded since the log was last read."""
        unread_paths = set(self.folder.iterdir()) - self.read
        self.read |= unread_paths
        return sorted(tuple(json.loads(path.read_text())) for path in unread_paths)

    def new_requests(self):
        return [request for _, request in self.new_calls()]


def make_failing_reply(marker, reply):
    """Return a reply function that raises ``ValueError`` for requests containing ``marker``."""

    def respond(request):
        if marker in request:
            raise ValueError("refused")
        return reply

    return respond
