"""Entry point: run a job with ``python -m storecast``, or pass this file to ``spark-submit``."""

from storecast.cli import main

if __name__ == "__main__":
    main()
