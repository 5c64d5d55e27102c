"""payerlake: health-insurance claims marts as Spark DataFrame functions.

Medical claims, pharmacy claims and enrollment spans go in; analysis-ready
marts come out: service categories, acute inpatient encounters, the core
clinical tables, member months and PMPM, readmissions, CCSR and chronic
condition groupings, CMS-HCC risk scores and data-quality profiles.

Every operator is a lazy ``DataFrame -> DataFrame`` function built from
Spark SQL expressions, so Catalyst plans the whole chain.
"""

from payerlake.config import Config

__all__ = ["Config"]
