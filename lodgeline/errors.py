"""User-facing exceptions raised by jobs."""


class LodgelineError(RuntimeError):
    """Base class for the library's exceptions."""


class MissingTableError(LodgelineError):
    """A job's input table has not been written."""


class CommitConflictError(LodgelineError):
    """A concurrent writer committed to the same tables first. Nothing was published; retry the job."""


class DataTestError(LodgelineError):
    """Data tests failed, so nothing was published."""
