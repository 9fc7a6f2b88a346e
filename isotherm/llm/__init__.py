"""Text corpus preparation for language model training: filtering, deduplication, decontamination and mixing.

Operators take a DataFrame with `doc_id` (integer) and `text` columns. Unless documented otherwise:

- null text is treated as an empty string, and long text is never truncated;
- each input row produces one output row, including duplicates and rows with a null `doc_id`;
- extra columns pass through, except that a result column overwrites an input column of the same name;
- empty input produces an empty result with the usual schema.
"""
