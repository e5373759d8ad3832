"""Operators that prepare a text corpus for training a language model.

Each takes a DataFrame with an integer ID and a text column, reads only the columns it needs, and
ignores the rest. Handling of null and duplicate IDs depends on the type of operator:

- *Row-level* (language ID, license scanning, token counts, decontamination): every input row
  produces one output row, even if its ID is null or duplicated.
- *Cross-document* (the three dedups, packing, archives, site templates): results reference IDs, so
  rows with a null ID are dropped. For duplicate IDs, the row whose text sorts last is used.
"""
