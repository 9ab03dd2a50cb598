"""Exception types that callers can handle separately."""


class DataError(ValueError):
    """The input data violates a constraint and the job cannot continue."""


class SettingError(ValueError):
    """A required configuration setting is missing or malformed."""


class ConcurrentRunError(RuntimeError):
    """Another run has locked or just modified a resource that this run was about to modify."""


class RetriesExhaustedError(RuntimeError):
    """A failing step has reached its retry limit."""


class DrillInterruption(RuntimeError):
    """A failure injected deliberately to test job recovery."""
