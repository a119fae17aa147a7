"""Predefined exports of all qualifying encounters in a dataset, using the default study config.

Each export overwrites the files in `output`, or writes to a scratch folder if no output is given.
"""

from pyspark.sql import DataFrame, SparkSession

from searoom.encounters.pairs import PAIR_KEY
from searoom.exports import maps, reports, track_files
from searoom.operators.ranking import with_rank
from searoom.plans.detection import Detection
from searoom.storage.folders import Folder
from searoom.storage.scratch import materialize, scratch_folder
