"""Text corpus preparation for language-model training.

Filters: ``urls``, ``quality``, ``toxicity``, ``secret_scan``, ``near_duplicates`` and
``decontamination``. Dataset assembly: ``chat``, ``token_counts``, ``mixing`` and ``packing``.
``queries`` runs each over a directory of Parquet tables.

Documents are rows with ``doc_id`` BIGINT and ``text`` STRING. Null text is treated as empty.
Columns added by an operator overwrite existing columns of the same name; all others pass through.
"""
