"""Path operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from pyspark.sql import SparkSession

from txnscore.errors import MissingInputError, SettingsError

_COMMIT_MARKER = "_COMMITTED"


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether any path matches ``location``, which may be a glob pattern."""
    return _count_glob_matches(spark, location) > 0


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` is a single file rather than a folder."""
    file_system, path = resolve_path(spark, location)
    return file_system.isFile(path)


def touch(spark: SparkSession, location: str) -> None:
    """Create an empty file and any missing parent folders."""
    file_system, path = resolve_path(spark, location)
    file_system.create(path).close()


def commit_folder(spark: SparkSession, folder: str) -> None:
    """Mark a folder as fully written, which makes it visible to ``list_committed_folders``."""
    touch(spark, f"{folder}/{_COMMIT_MARKER}")


def is_committed(spark: SparkSession, folder: str) -> bool:
    """Return whether a folder has a commit marker."""
    return is_file(spark, f"{folder}/{_COMMIT_MARKER}")


def list_committed_folders(spark: SparkSession, parent: str) -> list[str]:
    """Return the sorted names of the committed folders directly under ``parent``."""
    file_system, pattern = resolve_path(spark, f"{parent}/*/{_COMMIT_MARKER}")
    markers = file_system.globStatus(pattern) or []
    return sorted(marker.getPath().getParent().getName() for marker in markers)


def require_input(spark: SparkSession, location: str, description: str) -> None:
    """Raise ``MissingInputError`` if ``location`` does not exist."""
    if not exists(spark, location):
        raise MissingInputError(f"No {description} found at {location}")


def require_replaceable(
    spark: SparkSession, output: str, *protected_locations: str
) -> None:
    """Raise if overwriting ``output`` would delete a protected location or files no job wrote."""
    output_prefix = _to_qualified_prefix(spark, output)
    for location in protected_locations:
        scheme, separator, _ = location.partition("://")
        scheme_differs = separator and not output_prefix.startswith(f"{scheme}:")
        if not scheme_differs and _to_qualified_prefix(
            spark, location.partition("#")[0]
        ).startswith(output_prefix):
            raise SettingsError(f"Replacing {output} would destroy {location}")
    visible_count, part_count = (
        _count_glob_matches(spark, f"{output}/{pattern}")
        for pattern in ("[^_.]*", "part-*")
    )
    if is_file(spark, output) or visible_count > part_count:
        raise SettingsError(
            f"Replacing {output} would destroy files that no job has written"
        )


def resolve_path(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location, using the session's config."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path


def _count_glob_matches(spark: SparkSession, pattern: str) -> int:
    file_system, path = resolve_path(spark, pattern)
    return len(file_system.globStatus(path) or ())


def _to_qualified_prefix(spark: SparkSession, location: str) -> str:
    file_system, path = resolve_path(spark, location)
    return file_system.makeQualified(path).toString().rstrip("/") + "/"
