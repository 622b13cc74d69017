import os

# Keep NumPy single-threaded so that it doesn't compete with Spark for CPU cores.
os.environ.setdefault("OMP_NUM_THREADS", "1")
