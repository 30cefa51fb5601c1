"""herdspark: livestock-herd lifecycle analytics as Spark jobs.

Sub-packages:

* ``sources``   -- declared schemas, readers and landing jobs for the farm tables.
* ``functions`` -- column expressions (id cleaning, whole months, banding, text classes)
                   and small scalar distribution helpers used on k-row test results.
* ``operators`` -- reusable ``DataFrame -> DataFrame`` building blocks (gap sessions,
                   as-of matching, latest record per key, exact ranks, profiles, tests, models).
* ``plans``     -- the domain jobs composed from the operators (lactation cycles,
                   reproduction, health, registry, audits, studies, survival, sales).
* ``streaming`` -- continuous, restart-safe landing of daily milk files.
"""

__version__ = "0.1.0"
