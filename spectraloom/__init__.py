"""Spark jobs for building emulators of matter power spectra.

``plans`` and ``streaming`` contain the runnable jobs. They are composed from ``sources`` (files and
tables), ``operators`` (DataFrame to DataFrame), ``functions`` (Column to Column), ``solvers``
(running a user's solver) and ``emulator`` (training and scoring networks).
"""

__version__ = "0.1.0"
