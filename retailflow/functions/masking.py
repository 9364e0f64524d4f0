"""Role-based masking of personal data.

Masking rewrites values for display; it does not grant or deny access.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Roles that read personal data unmasked, and roles that read a partial email.
FULL_ACCESS_ROLES = ("ACCOUNTADMIN", "ADMIN")
PARTIAL_EMAIL_ROLES = ("ANALYST", "OPERATIONS")
EMAIL_MASK = "********"
EMAIL_PREFIX_MASK = "*****@"
PHONE_MASK = "XXX-XXX-XXXX"


def _role(role) -> Column:
    return F.lit(role) if isinstance(role, str) else role


def mask_email(c, role) -> Column:
    """Full roles see the email; partial roles see it with everything through its
    last '@' replaced by '*****@' (no '@' leaves it as is, NULL stays NULL); any
    other role sees '********', even for NULL."""
    c = F.col(c) if isinstance(c, str) else c
    r = _role(role)
    return (F.when(r.isin(*FULL_ACCESS_ROLES), c)
            .when(r.isin(*PARTIAL_EMAIL_ROLES), F.regexp_replace(c, r"(?s)^.*@", EMAIL_PREFIX_MASK))
            .otherwise(F.lit(EMAIL_MASK)))


def mask_phone(c, role) -> Column:
    """Full roles see the phone; every other role sees 'XXX-XXX-XXXX', even for NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(_role(role).isin(*FULL_ACCESS_ROLES), c).otherwise(F.lit(PHONE_MASK))
