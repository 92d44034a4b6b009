"""Publication settings shared by every statement builder."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date, datetime, timezone

# Licence used when none is configured: the CC0 1.0 public-domain dedication.
DEFAULT_LICENSE = "https://creativecommons.org/publicdomain/zero/1.0/"

# Namespace UUID for the version-5 statement identifiers.
STATEMENT_NAMESPACE = "a7f3d2b1-8c4e-4f5a-9d6b-2e1c3f4a5b6c"

# Prefix of every record identifier.
RECORD_PREFIX = "openownership-register"


@dataclass(frozen=True)
class PublicationConfig:
    """Run-level constants that end up in every statement.

    The publication date and retrieval time are fixed once per run so that
    statement identifiers are reproducible; pass them explicitly for
    repeatable output.
    """

    publisher_name: str = "Register Publisher"
    publisher_uri: str | None = None
    license_url: str | None = DEFAULT_LICENSE
    publication_date: str = field(default_factory=lambda: date.today().isoformat())
    retrieved_at: str = field(
        default_factory=lambda: datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    record_prefix: str = RECORD_PREFIX
    statement_namespace: str = STATEMENT_NAMESPACE
    company_url_base: str = "https://register.example/companies"
    source_asserter_name: str = "Company register"
    source_asserter_uri: str | None = "https://register.example"
    company_source_description: str = "Register - data sourced from official company registers"
    officer_source_description: str = "Register - officer data sourced from official company registers"
    ownership_source_description: str = "Register - ownership data sourced from official company registers"


# Settings used by the registered example queries so that their output is reproducible.
FIXED_CONFIG = PublicationConfig(
    publisher_name="Test Publisher",
    publisher_uri="https://test.example.org",
    publication_date="2024-01-15",
    retrieved_at="2024-01-15T10:00:00Z",
)
