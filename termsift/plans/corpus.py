"""The corpus pipeline composed from the operators, starting at a listing.

These build on a listing of files (see ``termsift.sources.corpus``): the
documents are the base names of the readable files, ``N`` counts every one of
them (even those without text), and tokens come from the decoded text of each
file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from termsift.operators import index as ix
from termsift.session import stored
from termsift.sources.corpus import corpus_documents, file_texts, per_document_parts


def corpus_tokens(listing: DataFrame) -> DataFrame:
    """``(doc_id, term)`` for every token occurrence of the corpus."""
    return ix.tokenize(file_texts(listing).select("doc_id", "text"))


def corpus_counts(listing: DataFrame) -> DataFrame:
    """``(term, doc_id, cnt)`` of the corpus.

    Plain and gzip documents are counted separately (they never share a
    document), which keeps the counting shuffle of the plain files reusable
    by every branch of a plan that reads the counts more than once.
    """
    return per_document_parts(listing, lambda texts: ix.doc_word_count(ix.tokenize(texts.select("doc_id", "text"))))


def corpus_tf(listing: DataFrame) -> DataFrame:
    """``(term, doc_id, tf)`` of the corpus."""
    return ix.log_tf(corpus_counts(listing))


def corpus_n_docs(listing: DataFrame) -> DataFrame:
    """One row ``n_docs``: the documents of the corpus, empty ones included."""
    return ix.corpus_size(corpus_documents(listing))


def corpus_idf(listing: DataFrame) -> DataFrame:
    """``(term, df, idf)`` of the corpus."""
    return ix.inverse_document_frequency(ix.document_frequency(corpus_tf(listing)), corpus_n_docs(listing))


def corpus_index(listing: DataFrame) -> DataFrame:
    """``(term, doc_id, tfidf)``: the tf-idf index of the corpus."""
    tf = corpus_tf(listing)
    idf = ix.inverse_document_frequency(ix.document_frequency(tf), corpus_n_docs(listing))
    return ix.tfidf(tf, idf)


def corpus_index_for_terms(listing: DataFrame, terms: DataFrame) -> DataFrame:
    """``corpus_index`` restricted to the ``term`` values of ``terms``.

    The weights are those of the full index; the restriction is applied to
    the counts, so only the asked terms are weighted and joined.  These counts
    are stored, so that tf and df come from one reading of the corpus.
    """
    counts = stored(corpus_counts(listing).join(terms.select("term").distinct(), "term", "left_semi"), "asked-counts")
    tf = ix.log_tf(counts)
    return ix.tfidf(tf, ix.inverse_document_frequency(ix.document_frequency(tf), corpus_n_docs(listing)))
