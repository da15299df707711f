"""Have a language model comment on reports.

A model is any picklable function from a prompt and the most tokens to answer with to a
:class:`Reply`. Calls are made from the tasks, and a task that is retried calls again, so they
should be safe to repeat.
"""

from __future__ import annotations

import json
import os
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from urllib import request

import pandas as pd
from pyspark.sql import DataFrame

API_KEY_ENV_VAR = "QUOTEMILL_MODEL_KEY"
INSTRUCTION = (
    "You advise an equity analyst. For the most striking tickers in the report below, name a "
    "likely cause of the figure, what to check first, and one next step. Answer briefly in {}."
)

_COMMENT_SCHEMA = "report_id string, status string, comment string, raw_reply string, error string, attempts int"


@dataclass(frozen=True)
class Reply:
    """A model's comment, and its answer exactly as it came."""

    text: str
    raw: str


Model = Callable[[str, int], Reply]


def echo(prompt: str, max_tokens: int) -> Reply:
    """A stand-in model for dry runs. It repeats the first words of the report's body."""
    words = "".join(prompt.split("\n\n", 2)[2:]).split()
    text = " ".join(words[:max_tokens])
    return Reply(
        text,
        json.dumps({"model": "echo", "text": text, "cut": len(words) > max_tokens}),
    )


@dataclass(frozen=True)
class ChatEndpoint:
    """A model behind an HTTP endpoint that speaks the common chat-completions format.

    The access key is read on the executors from ``QUOTEMILL_MODEL_KEY``, so it is never part of a
    plan or a log.
    """

    url: str
    model: str
    temperature: float = 0.2
    timeout_seconds: float = 60.0

    def __call__(self, prompt: str, max_tokens: int) -> Reply:
        body = {
            "model": self.model,
            "messages": [{"role": "user", "content": prompt}],
            "max_tokens": max_tokens,
            "temperature": self.temperature,
        }
        call = request.Request(self.url, json.dumps(body).encode("utf-8"))
        call.add_header("Content-Type", "application/json")
        if key := os.environ.get(API_KEY_ENV_VAR):
            call.add_unredirected_header("Authorization", f"Bearer {key}")
        with request.urlopen(call, timeout=self.timeout_seconds) as response:
            raw = response.read().decode("utf-8")
        return Reply(json.loads(raw)["choices"][0]["message"]["content"], raw)


def resolve_model(name: str | None, url: str | None) -> Model | None:
    """The model that an endpoint knows by ``name``. Without one there is only 'echo', or none."""
    if name and url:
        return ChatEndpoint(url, name)
    if url or name not in (None, "echo"):
        raise ValueError(
            "Name both a model and its endpoint, or the model 'echo', or neither"
        )
    return name and echo


def generate_comments(
    prompts: DataFrame,
    model: Model | None,
    concurrency: int = 4,
    attempts: int = 3,
    pause_seconds: float = 1.0,
) -> DataFrame:
    """One row per ``report_id``: 'commented' with the reply, or 'failed' with the last error.

    At most ``concurrency`` calls run at a time, and the pause between attempts doubles. Without a
    model, every report is 'skipped'.
    """
    if attempts < 1:
        raise ValueError(f"At least one attempt is needed, not {attempts}")

    def ask(prompt: str, max_tokens: int) -> tuple:
        if model is None:
            return "skipped", None, None, "No model is configured", 0
        for attempt in range(1, attempts + 1):
            try:
                reply = model(prompt, max_tokens)
                return "commented", reply.text, reply.raw, None, attempt
            except Exception as error:
                if attempt == attempts:
                    return (
                        "failed",
                        None,
                        None,
                        f"{type(error).__name__}: {error}",
                        attempt,
                    )
                time.sleep(pause_seconds * 2 ** (attempt - 1))

    def ask_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            calls = batch.itertuples(index=False)
            yield pd.DataFrame([(report_id, *ask(*call)) for report_id, *call in calls])

    asked = prompts.select("report_id", "prompt", "max_tokens")
    return asked.repartition(concurrency, "report_id").mapInPandas(
        ask_all, _COMMENT_SCHEMA
    )
