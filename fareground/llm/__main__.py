"""``python -m fareground.llm JOB [options]`` runs a corpus job."""

from fareground.cli import main
from fareground.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
