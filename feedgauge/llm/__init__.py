"""Training corpus preparation: scoring, scanning, deduplication, mixing and packing.

Text operators take a DataFrame with ``doc_id`` and ``text`` columns; vector operators take one with
``vec_id`` and ``embedding``. The rest of the library does not depend on this package.
"""

from feedgauge.runtime import register_pickle_by_value

register_pickle_by_value(__name__)
