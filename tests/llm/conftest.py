import os
from pathlib import Path

# Python workers of a local session read the path from the environment.
os.environ["PYTHONPATH"] = os.pathsep.join([str(Path(__file__).resolve().parents[2]), os.environ.get("PYTHONPATH", "")])
