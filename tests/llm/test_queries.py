"""The jobs over a folder of tables, held against plain Python on small made-up tables."""

import hashlib
import random
import re

import pytest

import corpus_pipeline
from tests.llm.conftest import ODD_TEXTS, prose
from tests.llm.test_disclosure import plain_spans
from trialmart.llm import queries

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
LABELS = "doc_id long, quality int, toxic int"
VECTORS = "vec_id long, embedding array<float>"


def write_tables(spark, folder, texts):
    """Tables with the given texts; a fifth of them is marked as bad and toxic."""
    rng = random.Random(4)
    spark.createDataFrame([(i, t, "en", "host", len(t or "")) for i, t in enumerate(texts)], DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i % 5 > 0), int(i % 5 == 0)) for i in range(len(texts))], LABELS).write.parquet(f"{folder}/labels.parquet")
    vectors = [(i, [rng.gauss(0, 1) for _ in range(8)]) for i in range(len(texts))]
    spark.createDataFrame(vectors, VECTORS).write.parquet(f"{folder}/embeddings.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def texts():
    """Prose of which some holds personal data, with a few odd texts. The addresses and numbers are made up."""
    rng = random.Random(9)
    personal = ["ab@mail.example", "10.0.0.7", "4111 1111 1111 1111", "+1 (555) 010-9999", "cd@mail.example ef@mail.example"]
    return [f"{prose(rng, 60)} {' '.join(rng.sample(personal, rng.randint(0, 3)))} {prose(rng, 60)}" for _ in range(60)] + ODD_TEXTS


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("corpus"), texts)


@pytest.fixture(scope="module")
def empty_folder(spark, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("empty"), [])


def test_personal_data_is_counted_by_kind(spark, folder, texts):
    rows = {r.doc_id: r for r in queries.find_personal_data(spark, folder).collect()}
    kinds = ["email", "ip", "card", "phone"]
    for i, text in enumerate(texts):
        spans = plain_spans(text or "")
        assert [rows[i][f"n_{kind}"] for kind in kinds] == [sum(k == n for _, _, k in spans) for n in range(4)]
        assert rows[i].base_sha256 == hashlib.sha256(",".join(f"{kinds[k]}:{a}:{b}" for a, b, k in spans).encode()).hexdigest()


def test_line_job_counts_words(spark, folder, texts):
    for r in queries.judge_lines(spark, folder).collect():
        assert r.n_words == len(re.findall(r"[^\x20\x09-\x0D]+", texts[r.doc_id] or ""))


@pytest.mark.parametrize("job, columns", [
    (queries.encode_pieces, None),
    (queries.identify_languages, "doc_id long, held_out boolean, lang_pred string, score double"),
    (queries.judge_lines, "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean"),
    (queries.nearest_vectors, "query_id long, rank int, vec_id long, score double"),
    (queries.remove_repeated_passages, "doc_id long, text string"),
    (queries.pack_documents, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"),
    (queries.score_quality, "doc_id long, held_out boolean, score double, predicted int"),
    (queries.find_personal_data, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string"),
    (queries.group_near_duplicates, "doc_id long, fingerprint string, component_id long"),
    (queries.score_toxicity, "doc_id long, held_out boolean, score double, predicted int"),
    (queries.group_exact_copies, "doc_id long, keep_id long, group_size long, kept boolean, text_sha256 string"),
    (queries.audit_filters, "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, good_lost long, toxic_lost long, shapley long"),
    (corpus_pipeline.run, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"),
])
def test_jobs_take_small_and_empty_tables(spark, folder, empty_folder, texts, job, columns):
    found, none = job(spark, folder), job(spark, empty_folder)
    assert none.count() == 0
    if columns:
        types = dict(found.dtypes)
        assert {name: types.get(name) for name, _ in map(str.split, columns.split(", "))} == {name: kind.replace("long", "bigint") for name, kind in map(str.split, columns.split(", "))}
    ids = {r[0] for r in found.select(found.columns[0]).collect()}
    if job in (queries.nearest_vectors, queries.audit_filters, corpus_pipeline.run):
        assert ids
    else:
        assert ids == set(range(len(texts)))
