"""Per-file failure isolation for batches processed in a single Spark job."""

from collections.abc import Callable, Iterator, Sequence

from py4j.protocol import Py4JJavaError

from tillhouse.schemas import ERROR_MESSAGE_LIMIT

FileNames = Sequence[str]


def isolate_failures[Result](
    file_names: FileNames,
    process_batch: Callable[[FileNames], Result],
    check_storage: Callable[[], None],
) -> Iterator[tuple[FileNames, Result | Exception]]:
    """Process all files as one batch, bisecting failed batches down to individual files.

    Yields each batch with its result, or a single-file batch with its error. After each failure,
    `check_storage` may raise to abort the run, so an outage is not reported as a file error.
    """
    pending_batches = [file_names] if file_names else []
    while pending_batches:
        batch = pending_batches.pop()
        try:
            result = process_batch(batch)
        except Exception as error:
            check_storage()
            result = error
            if len(batch) > 1:
                midpoint = len(batch) // 2
                pending_batches += [batch[midpoint:], batch[:midpoint]]
                continue
        yield batch, result


def format_error(error: Exception) -> str:
    """Format an error as a non-empty message, truncated to the run log's length limit."""
    message = (
        error.java_exception.toString()
        if isinstance(error, Py4JJavaError)
        else str(error)
    )
    return (message.strip() or type(error).__name__)[:ERROR_MESSAGE_LIMIT]
