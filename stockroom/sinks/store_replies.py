"""Parsing of document store responses to bulk upserts."""

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

INSERTED = "inserted"
MATCHED = "matched"
REFUSED = "refused"
#: Outcome of a request that is pending in an outbox.
QUEUED = "queued"

# MongoDB error codes caused by the document itself: bad value, dollar sign or dot in a field name, modified
# immutable field, validation failure, document too large and duplicate key in a unique index.
_DOCUMENT_ERROR_CODES = (2, 52, 57, 66, 121, 10334, 11000)


class StoreWriteError(RuntimeError):
    """A bulk write failed with a store-side error and can be retried."""


class Reply(NamedTuple):
    """The store's response to one bulk write. Both lists are in request order."""

    outcomes: Sequence[str]
    #: The (field path, violated rule) pairs for each rejected document.
    reasons: Sequence[Sequence[tuple[str, str]] | None]
    #: Number of documents inserted or actually modified.
    written: int

    @classmethod
    def of_bulk_result(cls, result: Mapping, num_requests: int) -> "Reply":
        """Parse a MongoDB bulk write result, which has the same structure with or without errors."""
        errors = result.get("writeErrors", [])
        store_errors = [
            error for error in errors if error["code"] not in _DOCUMENT_ERROR_CODES
        ]
        if store_errors := store_errors + result.get("writeConcernErrors", []):
            raise StoreWriteError(
                f"The store couldn't finish a bulk: error {store_errors[0].get('code')}"
            )
        outcomes = [MATCHED] * num_requests
        reasons = [None] * num_requests
        for upsert in result.get("upserted", []):
            outcomes[upsert["index"]] = INSERTED
        for error in errors:
            violated_rules = (
                error.get("errInfo", {})
                .get("details", {})
                .get("schemaRulesNotSatisfied", [])
            )
            outcomes[error["index"]] = REFUSED
            reasons[error["index"]] = sorted(
                set(_flatten_validation_errors(violated_rules))
            ) or [("$", error["errmsg"])]
        return cls(outcomes, reasons, result["nUpserted"] + result["nModified"])


def _flatten_validation_errors(
    rules: Sequence[Mapping], *path: str
) -> Iterator[tuple[str, str]]:
    """Flatten MongoDB's nested validation error details into (field path, rule) pairs."""
    for rule in rules:
        if "propertiesNotSatisfied" in rule:
            for field in rule["propertiesNotSatisfied"]:
                yield from _flatten_validation_errors(
                    field["details"], *path, field["propertyName"]
                )
        elif "itemIndex" in rule:
            yield from _flatten_validation_errors(
                rule["details"], *path, str(rule["itemIndex"])
            )
        elif names := rule.get("missingProperties") or rule.get("additionalProperties"):
            yield from (
                (".".join([*path, name]), rule["operatorName"]) for name in names
            )
        else:
            yield ".".join(path) or "$", rule["operatorName"]
