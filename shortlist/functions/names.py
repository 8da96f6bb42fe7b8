"""Dataset names and the object keys and paths derived from them.

Writers use a name exactly as given, while probes normalise it first.
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    length,
    lit,
    regexp_count,
    regexp_replace,
    sequence,
    transform,
    when,
)

from shortlist.functions.text import remove_quotes, strip_whitespace

# A dataset NAME has the object key files/NAME.parquet, and clients replay it as store/NAME.parquet.
KEY_PREFIX = "files/"
STORE_ROOT = "store"
SUFFIX = ".parquet"


def strip_parquet_suffix(name: Column) -> Column:
    """Strip one trailing ``.parquet``. A suffix followed by a newline is not stripped."""
    return regexp_replace(name, re.escape(SUFFIX) + r"\z", "")


def normalise_name(name: Column) -> Column:
    """Trim whitespace, remove quotes and strip the suffix, in that order."""
    return strip_parquet_suffix(remove_quotes(strip_whitespace(name)))


def clean_name(text: Column) -> Column:
    """Return a probe's normalised lookup name. Null or empty text returns null and is never looked up."""
    return when(text != "", normalise_name(text))


def object_key(name: Column) -> Column:
    """Build the object key for a dataset name."""
    return concat(lit(KEY_PREFIX), name, lit(SUFFIX))


def folder_key(name: Column) -> Column:
    """Build the key of the directory that contains a dataset's files."""
    return concat(object_key(name), lit("/"))


def dataset_path(name: Column, root: str = STORE_ROOT) -> Column:
    """Build the path that clients use to replay a dataset."""
    return concat(lit(f"{root}/"), name, lit(SUFFIX))


def name_in_path(path: Column, root: str = STORE_ROOT) -> Column:
    """Extract the name from a path built by ``dataset_path``, or return null for any other path."""
    prefix = f"{root}/"
    name = path.substr(lit(len(prefix) + 1), length(path) - len(prefix + SUFFIX))
    return when(path.startswith(prefix) & path.endswith(SUFFIX), name)


def names_matching(key: Column) -> Column:
    """Return every name whose ``object_key`` is a prefix of ``key``.

    Such a prefix must end at an occurrence of the suffix, so there are very few per key. Enumerating them
    turns the prefix match into an equi-join.
    """
    relative_key = key.substr(lit(len(KEY_PREFIX) + 1), length(key))
    n_suffixes = regexp_count(relative_key, lit(re.escape(SUFFIX)))
    names = transform(
        sequence(lit(1), n_suffixes),
        lambda n: call_function("substring_index", relative_key, lit(SUFFIX), n),
    )
    return when(key.startswith(KEY_PREFIX) & relative_key.contains(SUFFIX), names)
