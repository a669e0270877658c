"""Audience-shaped data: masked researcher list and per-audience extracts.

Each audience's access becomes a job that publishes exactly the rows and
columns that audience may see. They shape data; access to the
source files themselves is a storage-permission matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The mask placed between the kept prefix and the domain, as the masked
# list has always shown it: three dots, a carriage return, a line feed, '@'.
MASK_SEPARATOR = "...\r\n@"


def masked_email(email: str = "email", separator: str = MASK_SEPARATOR):
    """First three characters, the separator, then the text after the first '@'.

    The domain part ends at the next '@' (empty without one); a null
    address gives the separator alone. A local part of three characters or
    fewer is fully shown, as the masked list has always done.
    """
    col = F.col(email)
    prefix = F.coalesce(F.substring(col, 1, 3), F.lit(""))
    domain = F.coalesce(F.split_part(col, F.lit("@"), F.lit(2)), F.lit(""))
    return F.concat(prefix, F.lit(separator), domain)


def masked_researchers(researcher: DataFrame, separator: str = MASK_SEPARATOR) -> DataFrame:
    """Every researcher row with the e-mail masked and workload/scholarship withheld."""
    return researcher.select("researcher_id", "researcher_name",
                             masked_email("email", separator).alias("masked_email"),
                             "degree", "active")


def auditor_project(project: DataFrame) -> DataFrame:
    """The project columns an external auditor may see (no budget, flag or funders)."""
    return project.select("project_id", "project_name", "start_date", "end_date", "status")


def auditor_publication(publication: DataFrame) -> DataFrame:
    """Publications without their author lists."""
    return publication.select("publication_id", "title", "publisher", "category", "published_on")


def coordinator_project(project: DataFrame) -> DataFrame:
    """Projects without funding links, which the coordinator is not granted."""
    return project.drop("funder_ids")
