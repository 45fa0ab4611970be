"""Prepare text corpora for language-model training.

``jobs`` contains the runnable jobs; the other modules provide the operators they use. Nothing else
in the library depends on this package.

Document operators read only the ``doc_id`` and ``text`` columns, so additional columns may have
any name. Null text is treated as an empty string, and text is never truncated.
"""
