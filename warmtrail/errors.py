"""Exception types that callers may want to handle separately."""


class SchemaError(ValueError):
    """A required DataFrame column is missing or has the wrong type."""


class BadRecordError(ValueError):
    """A strict run encountered a record that a lenient run would have quarantined."""


class HorizonError(ValueError):
    """The requested time is before the store's retention horizon, so no history is available."""


class VerificationError(OSError):
    """The output a job read back does not match what it was expected to write."""
