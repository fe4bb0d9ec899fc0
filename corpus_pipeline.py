"""From raw documents to packed training sequences, in stages that each read what the one before kept.

Run it with ``run(spark, data_dir)``, where the folder holds the tables
``documents`` and ``labels``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.llm import mixing, near_copies, packing, personal_data, toxicity
from marquee.llm.queries import DOMAIN_WEIGHTS, LABEL_CATEGORIES, label_categories, labelled_domains
from marquee.llm.shared import stored
from marquee.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity chain doesn't reject; null and empty texts stay."""
    chain = toxicity.fit_chain(docs, label_categories(read_table(spark, data_dir, "labels")), LABEL_CATEGORIES)
    return toxicity.without_toxic(docs, chain)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies; every null or empty text is a group of its own."""
    return near_copies.without_near_copies(docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with personal data in their texts replaced by its kind; null texts stay null."""
    return personal_data.redact(docs, personal_data.fit_selector(docs))


def mix_domains(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the target weights of the domains ask for."""
    return mixing.mixed(docs, labelled_domains(docs, read_table(spark, data_dir, "labels")), DOMAIN_WEIGHTS)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every piece of a document with its token ids and its place in training sequences.

    The texts were changed on the way here, so the ids can't be made again from the documents.
    ``packing.sequences`` joins them.
    """
    return packing.pack_documents(docs, with_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("personal data", redact_personal_data),
    ("mixing", mix_domains),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents; each stage's result is stored before the next reads it."""
    docs = read_table(spark, data_dir, "documents")
    for i, (name, stage) in enumerate(STAGES, 1):
        docs = stage(spark, docs, data_dir)
        if i < len(STAGES):
            docs = stored(docs, name.replace(" ", "-"))
    return docs
