from vitalflow.sources.tables import SCHEMAS, read_table, read_landed_requests
