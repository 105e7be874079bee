"""Jobs that run each corpus operator on the tables in a data directory, returning digests instead of large outputs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starshelf.llm import packing, secret_scan, warc
from starshelf.llm.content_archive import ContentArchive
from starshelf.llm.decontamination import flag_contamination
from starshelf.llm.digest_index import DigestIndex
from starshelf.llm.jaccard_join import JaccardJoin
from starshelf.llm.language_id import LanguageModel, fit_language_model
from starshelf.llm.repeated_spans import remove_repeated_spans
from starshelf.llm.token_records import write_token_records
from starshelf.llm.tokens import resolve_tokenizer_path
from starshelf.llm.toxicity import ToxicityModel, fit_toxicity_model
from starshelf.scratch import new_scratch_path

RECORD_TOKENIZER = "word_bpe_49k.json"
PACKING_TOKENIZER = "byte_bpe_50k.json"


def _read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out() -> Column:
    """Flag the third of the documents that is excluded from training. Rows with a null id are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1).alias("held_out")


def token_records(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as token records, read the files back, and return each document's position and checksum."""
    docs = _read_table(spark, data_dir, "documents")
    tokenizer_path = resolve_tokenizer_path(RECORD_TOKENIZER, tokenizer_dir)
    records = write_token_records(
        docs, output_dir or new_scratch_path(spark), tokenizer_path
    ).read()
    n_tokens = F.expr("octet_length(ids) DIV 4").alias("n_tokens")
    return records.select(
        "doc_id", "start", n_tokens, F.crc32("ids").alias("ids_crc32")
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents linked by a Jaccard similarity of at least 0.75 on five-word shingles."""
    return JaccardJoin(_read_table(spark, data_dir, "documents")).components()


def exact_duplicates(
    spark: SparkSession, data_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Deduplicate the documents by adding them to the digest index at ``index_dir``, or a new one, and flag those kept."""
    return DigestIndex(spark, index_dir or new_scratch_path(spark)).add(
        _read_table(spark, data_dir, "documents")
    )


def document_languages(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Train a language identifier on the documents that are not held out, and predict the language of every document.

    The model is saved to ``output_dir``, if given. Pass that directory as ``model_dir`` to load it and skip training.
    """
    docs = _read_table(spark, data_dir, "documents")
    model = (
        LanguageModel.load(spark, model_dir)
        if model_dir
        else fit_language_model(docs.filter(~held_out()))
    )
    if output_dir:
        model.save(spark, output_dir)
    return model.identify(docs).select("doc_id", held_out(), "lang_pred", "score")


def archived_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_revisit_bytes: int = 0,
) -> DataFrame:
    """Store the pages in a content-addressed archive, rebuild WARC files from it, and summarize their records."""
    pages = _read_table(spark, data_dir, "pages")
    base_dir = output_dir or new_scratch_path(spark)
    archive = ContentArchive(spark, f"{base_dir}/archive")
    archive.add(
        warc.build_page_headers(pages, min_revisit_bytes),
        warc.encode_page_payloads(pages),
    )
    warc.write_warc(archive.records(), f"{base_dir}/warc")
    return warc.describe_pages(warc.read_warc(spark, f"{base_dir}/warc"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each document for benchmark contamination and list the benchmark items it contains."""
    return flag_contamination(
        _read_table(spark, data_dir, "documents"),
        _read_table(spark, data_dir, "benchmark"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a digest for the base patterns.

    Each span covers the full match, so an assignment starts at its keyword.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def to_sortable_label(span: Column) -> Column:
        kind_rank = F.array_position(F.lit(list(secret_scan.SECRET_KINDS)), span.kind)
        label = F.concat_ws(":", span.kind, span.match_start, span.end)
        return F.struct(
            span.match_start.alias("start"),
            kind_rank.alias("place"),
            label.alias("label"),
        )

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.sort_array(F.transform(spans, to_sortable_label))["label"], ","
        )

    return secret_scan.find_secrets(_read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in secret_scan.BASE_PATTERNS
        ),
        F.sha2(format_spans(filter_by_kind(*secret_scan.BASE_PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated substrings of at least 400 bytes, and return per-document counts and a digest of the remaining text."""
    return remove_repeated_spans(_read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def toxicity_scores(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Train a toxicity classifier on the labels that are not held out, and score every document.

    The model is saved to ``output_dir``, if given. Pass that directory as ``model_dir`` to load it and skip training.
    """
    docs = _read_table(spark, data_dir, "documents")
    if model_dir:
        model = ToxicityModel.load(spark, model_dir)
    else:
        model = fit_toxicity_model(
            docs, _read_table(spark, data_dir, "labels").filter(~held_out())
        )
    if output_dir:
        model.save(spark, output_dir)
    return model.classify(docs).select("doc_id", held_out(), "score", "predicted")


def build_packing_report(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into sequences, replacing each piece's token ids with a checksum."""
    pieces = packing.tokenize_into_pieces(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    )
    with_checksums = pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return packing.assign_pieces_to_sequences(with_checksums)


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens, and return each piece's sequence and offset."""
    return build_packing_report(
        _read_table(spark, data_dir, "documents"), tokenizer_dir
    )
