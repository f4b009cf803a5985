"""Run a job from the command line: ``python -m cellcast <job> ...``, or pass this file to ``spark-submit``."""

from cellcast.cli import main

if __name__ == "__main__":
    main()
