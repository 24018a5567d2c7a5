"""Operators that turn raw text into training data for language models.

Cleaning: ``main_text``, ``url_filter``, ``language_id``, ``quality_rules`` and ``toxicity``. Deduplication:
``near_duplicates`` and ``decontamination``. Selection and analysis: ``resampling``, ``top_k_join`` and
``prefix_trie``. Training preparation: ``packing``, ``chat_trees`` and ``token_store``. ``queries`` runs them on a
directory of Parquet tables. The rest of the library does not depend on this package.
"""
