SELECT DISTINCT charge_id, user_id, account_id, cate_fid, is_delete, charge_time, add_time, remark FROM charges
