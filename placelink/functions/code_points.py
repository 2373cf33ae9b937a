"""Convert Arrow string arrays to NumPy arrays for character-level vectorized UDFs."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated code points of non-null strings, with each string's start offset and length."""
    concatenated = pc.binary_join(
        pa.ListArray.from_arrays([0, len(texts)], texts), pa.scalar("", texts.type)
    )
    code_points = np.frombuffer(
        concatenated[0].as_py().encode("utf-32-le"), np.dtype("<u4")
    )
    lengths = pc.utf8_length(texts).to_numpy().astype(np.int64)
    return code_points, np.cumsum(lengths) - lengths, lengths
