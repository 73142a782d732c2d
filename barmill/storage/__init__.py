"""Access to storage shared by the driver and executors."""

from barmill.storage.folders import Folder, Location, OwnFolder
from barmill.storage.scratch import Scratch, parquet_writer, work_folder

__all__ = [
    "Folder",
    "Location",
    "OwnFolder",
    "Scratch",
    "parquet_writer",
    "work_folder",
]
