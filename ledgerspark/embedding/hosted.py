"""HTTP client for hosted text models that implement the common JSON embeddings API."""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from dataclasses import dataclass
from urllib.error import HTTPError
from urllib.request import Request, urlopen

from ledgerspark.schemas import VECTOR_SIZE


@dataclass(frozen=True)
class HostedModel:
    """Client that posts {"model", "input", "dimensions"} and parses {"data": [{"index", "embedding"}]}.

    Use it as the `call` of an `EmbeddingService`. The bearer token is read on each executor from the
    environment variable named by `token_variable`, so it never appears in a query plan or a log.
    """

    url: str
    model: str
    token_variable: str | None = None
    timeout_seconds: float = 60.0
    open_url: Callable = urlopen

    def __call__(self, texts: list[str]) -> list[list[float] | None]:
        body = json.dumps(
            {"model": self.model, "input": texts, "dimensions": VECTOR_SIZE}
        )
        request = Request(self.url, body.encode(), {"Content-Type": "application/json"})
        if self.token_variable:
            request.add_unredirected_header(
                "Authorization", f"Bearer {os.environ[self.token_variable]}"
            )
        try:
            with self.open_url(request, timeout=self.timeout_seconds) as response:
                items = json.load(response)["data"]
        except HTTPError as error:
            # Some providers report quota errors only in the response body.
            raise RuntimeError(
                f"HTTP {error.code}: {error.read().decode(errors='replace')}"
            ) from None
        return [
            item.get("embedding")
            for item in sorted(items, key=lambda item: item["index"])
        ]
