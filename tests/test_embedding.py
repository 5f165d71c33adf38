"""Tests for embedders, rate limiting and the embedding job. Hosts, errors and the token are fake."""

import hashlib
import io
import json
from urllib.error import HTTPError

import numpy as np
import pytest

from ledgerspark.embedding.embedder import validate_embeddings
from ledgerspark.embedding.hosted import HostedModel
from ledgerspark.embedding.service import EmbeddingService
from ledgerspark.embedding.trigrams import trigram_vectors
from ledgerspark.jobs.embedding import (
    EmbeddingAttempt,
    EmbeddingError,
    embed_pending,
    requeue_vectors,
)
from ledgerspark.operators.run_logs import audit_retries
from ledgerspark.plans import vectors, vectors_sql
from ledgerspark.schemas import ANALYTICS, ID, VECTOR_SIZE
from ledgerspark.streaming.ingest import categorize_on_arrival
from tests.support.comparing import (
    accuracy,
    assert_same_rows,
    collect_records,
    run_sql,
    values,
)
from tests.support.odd_tables import EDGE_CASE_TEXTS
from tests.support.rows import (
    axis_vector,
    frame,
    read_rows,
    make_stored_row,
    write_tables,
)
from tests.support.sessions import data_files


def make_flaky_service(*errors):
    """Return a service whose calls raise each of `errors` before succeeding, and a list of its sleep durations."""
    pending_errors, delays = list(errors), []

    def embed(texts):
        if pending_errors:
            raise RuntimeError(pending_errors.pop(0))
        return trigram_vectors(texts)

    return EmbeddingService("test", embed, sleep=delays.append), delays


def make_constant_embedder(value):
    return lambda texts: np.full((len(texts), VECTOR_SIZE), value)


def make_no_sleep_service(name, embedder):
    return EmbeddingService(name, embedder, lanes=2, sleep=lambda seconds: None)


def first_embedding_values(store):
    return dict(
        values(
            store.analytics.read().selectExpr(ID, "get(text_embedding, 0) AS first"),
            ID,
            "first",
        )
    )


def test_trigram_vectors_match_reference_implementation():
    texts = [text for text in EDGE_CASE_TEXTS if text is not None]
    for text, vector in zip(texts, trigram_vectors(texts), strict=True):
        counts = np.zeros(VECTOR_SIZE)
        for i in range(len(text) - 2):
            counts[
                int(hashlib.md5(text[i : i + 3].encode()).hexdigest()[:8], 16)
                % VECTOR_SIZE
            ] += 1
        assert vector == pytest.approx(counts / (np.linalg.norm(counts) or 1))
    assert not trigram_vectors(["", "A"]).any()


def test_missing_embeddings_fall_back_to_zero_vectors():
    matrix, is_fallback = validate_embeddings([None, axis_vector(1), []], 3)
    assert matrix.sum(axis=1).tolist() == [0, 1, 0]
    assert is_fallback.tolist() == [True, False, True]


def test_rejects_wrong_embedding_count_or_dimension():
    with pytest.raises(ValueError, match="1 vectors for 2 texts"):
        validate_embeddings([axis_vector(0)], 2)
    with pytest.raises(ValueError, match="of 3 values"):
        validate_embeddings([[1.0] * 3], 1)


def test_retries_eight_rate_limit_errors_with_backoff():
    service, delays = make_flaky_service(
        "HTTP 429", "RESOURCE_EXHAUSTED", *["Quota exceeded for today"] * 6
    )
    response = service.request(["ABC"])
    assert len(response.vectors) == 1
    assert (
        [call.waited_seconds for call in response.calls] == delays
        and len(delays) == 9
        and delays[-1] == 2
    )
    assert all(
        2 + 3 * attempt <= delay <= 5 + 3 * attempt
        for attempt, delay in enumerate(delays[:-1], 1)
    )


@pytest.mark.parametrize(
    ("errors", "waits"),
    [(["429"] * 9, 8), (["quota exceeded"], 0), (["429", "HTTP 500"], 1)],
)
def test_request_fails_on_exhausted_retries_or_non_retryable_error(errors, waits):
    service, delays = make_flaky_service(*errors)
    response = service.request(["ABC"])
    assert response.vectors is None
    assert [call.error_text for call in response.calls] == errors
    assert [call.outcome for call in response.calls] == ["retried"] * waits + ["failed"]
    assert len(delays) == waits


@pytest.mark.parametrize(
    ("lanes", "quota"), [(8, 3), (8, 20), (8, 1_500), (1_000, 600)]
)
def test_combined_request_rate_stays_within_quota(lanes, quota):
    service = EmbeddingService(
        "test", trigram_vectors, lanes, quota, sleep=lambda seconds: None
    )
    (call,) = service.request(["ABC"]).calls
    assert service.open_lanes * 60 / call.waited_seconds <= quota


def test_hosted_client_sends_token_and_orders_embeddings_by_index(monkeypatch):
    def fake_urlopen(request, timeout):
        assert request.get_header("Authorization") == "Bearer made-up"
        assert json.loads(request.data) == {
            "model": "small",
            "input": ["A", "B"],
            "dimensions": VECTOR_SIZE,
        }
        return io.StringIO(
            json.dumps({"data": [{"index": 1}, {"index": 0, "embedding": [0.5]}]})
        )

    monkeypatch.setenv("EMBEDDING_TOKEN", "made-up")
    assert HostedModel(
        "https://embed.example", "small", "EMBEDDING_TOKEN", open_url=fake_urlopen
    )(["A", "B"]) == [[0.5], None]


def test_hosted_client_error_includes_status_and_body():
    def fake_urlopen(request, timeout):
        raise HTTPError(
            request.full_url, 403, "Forbidden", None, io.BytesIO(b"Quota exceeded")
        )

    with pytest.raises(RuntimeError, match="HTTP 403: Quota exceeded"):
        HostedModel("https://embed.example", "small", open_url=fake_urlopen)(["A"])


def test_stored_embeddings_match_hosted_response(spark, odd_data, empty_data):
    def fake_urlopen(request, timeout):
        embeddings = enumerate(
            trigram_vectors(json.loads(request.data)["input"]).tolist()
        )
        return io.StringIO(
            json.dumps(
                {
                    "data": [
                        {"index": index, "embedding": vector}
                        for index, vector in embeddings
                    ]
                }
            )
        )

    service = make_no_sleep_service(
        "small", HostedModel("https://embed.example", "small", open_url=fake_urlopen)
    )
    for data in (odd_data, empty_data):
        embedded_df = vectors.embed_pending_rows(spark, data, service)
        assert_same_rows(
            embedded_df.toArrow(), run_sql(data, vectors_sql.EMBED_PENDING_ROWS)
        )


def test_batch_failure_is_isolated_and_all_calls_are_logged(spark, store):
    def flaky_embedder(texts):
        if (texts.try_no, texts.batch_no) == (1, 2):
            raise RuntimeError("HTTP 503")
        return trigram_vectors(texts)

    df = frame(
        spark,
        ANALYTICS,
        [make_stored_row("T", normalized_desc=f"SHOP {n % 40}") for n in range(120)],
    )
    store.analytics.append(df)
    with pytest.raises(EmbeddingError, match="HTTP 503"):
        embed_pending(
            store,
            make_no_sleep_service("small", flaky_embedder),
            EmbeddingAttempt(least_writes=3),
        )
    assert store.transactions.read().where("vector IS NULL").count() == 45
    store.analytics.append(df)
    assert (
        embed_pending(
            store,
            make_no_sleep_service("small", flaky_embedder),
            EmbeddingAttempt(try_no=2),
        ).changed_rows
        == 165
    )
    audit_rows = values(
        audit_retries(store.embedding_calls.read()), "try_no", "batch_no", "outcome"
    )
    assert audit_rows == [(1, 1, "ok"), (1, 2, "fatal"), (1, 3, "ok"), (2, 1, "ok")]


@pytest.mark.parametrize(
    "embedder",
    [
        make_constant_embedder(7.0),
        make_no_sleep_service("test", make_constant_embedder(7.0)),
    ],
)
def test_embeds_only_pending_rows(spark, store, embedder):
    rows = [
        make_stored_row("NULL"),
        make_stored_row("EMPTY", text_embedding=[]),
        make_stored_row("SHORT", text_embedding=[1.0]),
        make_stored_row("NO TEXT", normalized_desc=None),
    ]
    store.analytics.append(frame(spark, ANALYTICS, rows))
    assert embed_pending(store, embedder).changed_rows == 2
    assert first_embedding_values(store) == {
        "NULL": 7,
        "EMPTY": 7,
        "SHORT": 1,
        "NO TEXT": None,
    }
    files_before = data_files(store.transactions), data_files(store.vectors)
    assert embed_pending(store, embedder).changed_rows == 0
    assert (data_files(store.transactions), data_files(store.vectors)) == files_before


def test_embedding_appends_vectors_without_rewriting_existing_files(spark, store):
    rows = [
        make_stored_row("A"),
        *[make_stored_row(key, text_embedding=axis_vector(0)) for key in "BC"],
    ]
    store.analytics.append(frame(spark, ANALYTICS, rows))
    files_before = set(data_files(store.vectors))
    assert values(
        embed_pending(store, make_constant_embedder(7.0)).read(), "embedded_now"
    ) == [False, False, True]
    assert first_embedding_values(store) == {"A": 7, "B": 1, "C": 1}
    assert (
        files_before < set(data_files(store.vectors))
        and store.vectors.read().count() == 2
    )


def test_stored_vectors_are_not_recomputed_after_stop_or_crash(spark, store):
    def crash():
        raise OSError("the machine is gone")

    store.analytics.start_from(
        frame(
            spark,
            ANALYTICS,
            [make_stored_row(f"T{n}", normalized_desc=f"{n}") for n in range(60)],
        )
    )
    embed_pending(
        store,
        make_constant_embedder(1.0),
        EmbeddingAttempt(least_writes=3, should_stop=lambda: True),
    )
    values_after_stop = first_embedding_values(store)
    assert set(values_after_stop.values()) == {1, None}
    with pytest.raises(OSError):
        embed_pending(
            store,
            make_constant_embedder(2.0),
            EmbeddingAttempt(least_writes=2, should_stop=crash),
        )
    embed_pending(store, make_constant_embedder(3.0))
    assert {
        (values_after_stop[key], value)
        for key, value in first_embedding_values(store).items()
    } == {(1, 1), (None, 2), (None, 3)}
    assert store.vectors.read().count() == 60


@pytest.mark.parametrize(
    "answer", [None, [0.0] * VECTOR_SIZE], ids=["no_values", "all_zero"]
)
def test_requeued_texts_are_embedded_again(spark, store, answer):
    store.analytics.append(
        frame(
            spark,
            ANALYTICS,
            [make_stored_row("A"), make_stored_row("B", text_embedding=axis_vector(0))],
        )
    )
    embed_pending(
        store, make_no_sleep_service("test", lambda texts: [answer] * len(texts))
    )
    assert first_embedding_values(store) == {"A": 0, "B": 1}
    assert requeue_vectors(store).changed_rows == 1
    with pytest.raises(EmbeddingError, match="not finite"):
        embed_pending(
            store, make_no_sleep_service("test", make_constant_embedder(np.nan))
        )
    embed_pending(store, make_no_sleep_service("test", make_constant_embedder(2.0)))
    assert first_embedding_values(store) == {"A": 2, "B": 1}


def test_switching_embedder_reembeds_all_rows_with_descriptions(
    spark, odd_data, tmp_path
):
    unembedded_rows = [
        row | {"text_embedding": None}
        for row in read_rows(odd_data, "transaction_analytics")
    ]
    expected = run_sql(
        write_tables(tmp_path, transaction_analytics=unembedded_rows),
        vectors_sql.EMBED_PENDING_ROWS,
    )
    result_df = vectors.switch_embedder(spark, odd_data)
    compared_columns = [ID, "normalized_desc", "dims", "checksum"]
    assert_same_rows(
        result_df.select(*compared_columns).toArrow(), expected.select(compared_columns)
    )
    scored_rows = collect_records(result_df.where("scored_now AND switched"))
    assert len(scored_rows) == sum(
        row["normalized_desc"] is not None and not row["predicted_category"]
        for row in unembedded_rows
    )
    assert accuracy(scored_rows, "user_feedback_cat") > 0.7


def test_vector_count_mismatch_writes_nothing(spark, store):
    store.analytics.append(frame(spark, ANALYTICS, [make_stored_row("A")]))
    with pytest.raises(Exception, match="0 vectors for 1 texts"):
        embed_pending(store, lambda texts: [])
    assert first_embedding_values(store) == {"A": None}
