SELECT request_id, status, color_sum FROM catalog_answers
