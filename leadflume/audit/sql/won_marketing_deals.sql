SELECT * FROM deals WHERE acquisition_channel = 'Marketing' AND pipeline_stage = 'Closed Won'
