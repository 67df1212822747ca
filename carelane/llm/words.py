"""Words of many texts as numbers, so that work on words is done once for each distinct one."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def distinct_words(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The distinct words (between ASCII white space), each word's number, and where each text's words begin.

    The last array has one more entry than there are texts; a null text has no words.
    """
    words = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    # splitting leaves an empty word at either end of a text that begins or ends with white space
    coded = words.flatten().dictionary_encode()
    numbers = coded.indices.to_numpy(zero_copy_only=False)
    bounds = words.offsets.to_numpy() - words.offsets[0].as_py()
    names = coded.dictionary.to_pylist()
    if "" in names:
        real = numbers != names.index("")
        bounds = np.concatenate([[0], np.cumsum(real)])[bounds]
        numbers = numbers[real]
    return names, numbers, bounds.astype(np.int64)
